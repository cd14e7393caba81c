"""Decode the JSON messages that trigger jobs: arrival notifications and export requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.functions.dates import ISO_DATE_FORMAT, business_date_range, parse_date
from parlane.functions.expressions import evaluate_once
from parlane.functions.payloads import (
    form_decode,
    get_json_integer,
    parse_payload,
    get_json_string,
)

_FIRST_RECORD = "$.Records[0].s3"


def decode_notifications(events_df: DataFrame) -> DataFrame:
    """Add ``status``, ``bucket``, ``file_path`` and ``size_bytes`` from each notification's first record.

    A notification is 'ok' if it has a bucket and a key. Test events and malformed payloads are marked
    'unusable' and get null fields. Notifications are not deduplicated, so this also works on a stream.
    """

    def extract_fields(payload: Column) -> Column:
        return F.struct(
            get_json_string(payload, f"{_FIRST_RECORD}.bucket.name").alias("bucket"),
            evaluate_once(
                get_json_string(payload, f"{_FIRST_RECORD}.object.key"), form_decode
            ).alias("file_path"),
            get_json_integer(payload, f"{_FIRST_RECORD}.object.size").alias(
                "size_bytes"
            ),
        )

    is_valid = (F.col("bucket") != "") & (F.col("file_path") != "")
    # The generator blocks predicate pushdown, so downstream filters don't parse the payload again.
    parsed_df = events_df.select(
        "*",
        F.inline(
            F.array(evaluate_once(parse_payload(F.col("payload")), extract_fields))
        ),
    )
    return parsed_df.select(
        *events_df.columns,
        F.when(is_valid, "ok").otherwise("unusable").alias("status"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("bucket", "file_path", "size_bytes")
        ),
    )


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests and add their ``mode`` and ``run_dates`` (empty if no run is requested).

    ``current_date`` requests a single run on any day of the week. Otherwise, ``start_date`` and ``end_date``
    request a backfill of every Monday to Friday in that range.
    """

    def extract_dates(payload: Column) -> Column:
        aliases = {
            "current_date": "day",
            "start_date": "first_day",
            "end_date": "last_day",
        }
        return F.struct(
            *(
                parse_date(get_json_string(payload, f"$.{key}"), ISO_DATE_FORMAT).alias(
                    alias
                )
                for key, alias in aliases.items()
            )
        )

    is_daily = F.col("day").isNotNull()
    backfill_dates = F.coalesce(
        business_date_range(F.col("first_day"), F.col("last_day")), F.array()
    )
    return (
        requests_df.distinct()
        .select(
            "*",
            F.inline(
                F.array(evaluate_once(parse_payload(F.col("payload")), extract_dates))
            ),
        )
        .select(
            *requests_df.columns,
            F.when(is_daily, "daily").otherwise("backfill").alias("mode"),
            F.when(is_daily, F.array("day"))
            .otherwise(backfill_dates)
            .alias("run_dates"),
        )
    )


def explode_requested_runs(decoded_df: DataFrame) -> DataFrame:
    """Return one row per decoded request and run date."""
    runs_df = decoded_df.select(
        "request_id",
        F.explode_outer("run_dates").alias("run_dt"),
        "mode",
        "requested_ts",
    )
    return runs_df.filter(F.col("run_dt").isNotNull())
