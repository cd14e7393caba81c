"""Reports on vendor files in the landing folder: schema drift, data quality, redeliveries and timeliness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.execution import checkpoint
from parlane.functions.expressions import string_array_literal
from parlane.functions.text import is_malformed, is_missing, split_cells, to_number
from parlane.layouts import BOND, FEEDS, PRICE, Feed
from parlane.operators.file_checks import ACCEPTED, validate_price_files, line_date
from parlane.operators.skew import hint_shuffle_join, with_row_number
from parlane.sources.vendor_files import (
    explode_lines,
    has_known_columns,
    parse_files,
    route_files,
)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return the missing, unexpected, repeated and moved columns in bond file headers, with 1-based positions."""
    expected_header = string_array_literal(BOND.headings)
    header = F.col("header")

    def compare_column(name: Column) -> Column:
        expected_pos, found_pos = (
            F.array_position(names, name).cast("int")
            for names in (expected_header, header)
        )
        change = (
            F.when(found_pos == 0, "missing")
            .when(expected_pos == 0, "unexpected")
            .when(F.size(header) - F.size(F.array_remove(header, name)) > 1, "repeated")
            .when(found_pos != expected_pos, "moved")
        )
        return F.struct(
            name.alias("column_name"),
            change.alias("change"),
            F.when(expected_pos > 0, expected_pos).alias("expected_pos"),
            F.when(found_pos > 0, found_pos).alias("found_pos"),
        )

    names = F.when(header != expected_header, F.array_union(expected_header, header))
    return (
        parse_files(files, BOND)
        .select("file_id", F.inline(F.transform(names, compare_column)))
        .filter("change is not null")
    )


def find_date_mismatches(files: DataFrame) -> DataFrame:
    """Return accepted price files with a different or missing date on later lines, which the first-row check misses."""
    row_dates = F.col("row_dates")
    file_dt = F.col("file_dt")
    has_date_mismatch = (F.size("pricing_dates") > 1) & (F.col("verdict") == ACCEPTED)
    return (
        validate_price_files(files)
        .withColumn(
            "row_dates",
            F.explode(
                F.when(has_date_mismatch, F.array(F.transform("body", line_date)))
            ),
        )
        .select(
            "file_id",
            "file_dt",
            "data_lines",
            F.size(F.filter(row_dates, lambda row_dt: row_dt != file_dt))
            .cast("bigint")
            .alias("other_date_lines"),
            F.size(F.filter(row_dates, lambda row_dt: row_dt.isNull()))
            .cast("bigint")
            .alias("no_date_lines"),
            F.array_min(row_dates).alias("min_row_dt"),
            F.array_max(row_dates).alias("max_row_dt"),
        )
    )


def profile_cells(files: DataFrame) -> DataFrame:
    """Profile raw cells per feed, file date and column: missing count, invalid number count and numeric range."""

    def profile_feed(feed: Feed) -> DataFrame:
        readable_body = F.when(has_known_columns(), F.col("body"))
        lines = explode_lines(
            parse_files(files, feed).filter("file_dt is not null"), readable_body
        )
        num_fields = len(feed.fields)
        padded_cells = F.slice(
            F.concat(
                split_cells(F.col("line_text")), F.array_repeat(F.lit(""), num_fields)
            ),
            1,
            num_fields,
        )
        is_numeric = F.col("place").isin(
            [idx for idx, field in enumerate(feed.fields) if field.is_numeric]
        )
        return (
            lines.filter(~is_malformed(F.col("line_text")))
            .select("file_dt", F.posexplode(padded_cells).alias("place", "cell"))
            .withColumn(
                "number",
                F.when(is_numeric, to_number(F.col("cell"), feed.groups_digits)),
            )
            .groupBy("file_dt", "place")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(is_missing(F.col("cell"))).alias("missing_cells"),
                F.count("number").alias("numbers"),
                F.min("number").alias("min_value"),
                F.max("number").alias("max_value"),
            )
            .select(
                F.lit(feed.name).alias("feed"),
                "file_dt",
                F.get(string_array_literal(feed.headings), "place").alias(
                    "column_name"
                ),
                "line_count",
                "missing_cells",
                F.when(
                    is_numeric, F.expr("line_count - missing_cells - numbers")
                ).alias("bad_numbers"),
                "min_value",
                "max_value",
            )
        )

    return profile_feed(BOND).union(profile_feed(PRICE))


def reconcile_notifications(
    files: DataFrame, decoded_notifications: DataFrame
) -> DataFrame:
    """Return the paths where the number of landed files differs from the number of distinct valid notifications."""
    landed_paths = files.selectExpr("file_path", "true as is_file")
    notified_paths = decoded_notifications.filter("status = 'ok'").selectExpr(
        "file_path", "false"
    )
    file_count = F.col("file_count")
    event_count = F.col("event_count")
    finding = (
        F.when(event_count == 0, "never_announced")
        .when(file_count == 0, "no_file")
        .when(event_count < file_count, "too_few_notices")
        .otherwise("too_many_notices")
    )
    return (
        landed_paths.union(notified_paths)
        .groupBy("file_path")
        .agg(
            F.count_if("is_file").alias("file_count"),
            F.count_if(~F.col("is_file")).alias("event_count"),
        )
        .filter(file_count != event_count)
        .withColumn("finding", finding)
    )


def diff_redeliveries(files: DataFrame) -> DataFrame:
    """Diff each file against its previous version, flagging identical content and counting added and removed data lines.

    Versions are paired by feed and file name using metadata only, and only pairs that differ are exploded into lines.
    """
    file_keys = ["feed", "file_name"]
    versions = (
        route_files(files)
        .filter("feed is not null")
        .select(*file_keys, "arrived_ts", "file_id")
    )
    ranked = with_row_number(versions, file_keys, ["arrived_ts", "file_id"], "drop_no")
    previous = ranked.selectExpr(
        *file_keys, "drop_no + 1 as drop_no", "file_id as previous_file_id"
    )
    pairs = checkpoint(
        ranked.join(previous, [*file_keys, "drop_no"]).select(
            "file_id", "previous_file_id"
        )
    )

    def get_file_contents(id_col: str, prefix: str) -> DataFrame:
        paired_files = files.join(
            pairs.select(F.col(id_col).alias("file_id")), "file_id", "left_semi"
        )
        parsed_files = parse_files(paired_files, *FEEDS).select(
            "file_id", "content", "body"
        )
        return hint_shuffle_join(
            parsed_files.toDF(id_col, f"{prefix}_content", f"{prefix}_body")
        )

    is_identical = F.col("old_content") == F.col("new_content")
    diff_lines = (
        pairs.join(get_file_contents("previous_file_id", "old"), "previous_file_id")
        .join(get_file_contents("file_id", "new"), "file_id")
        .select(
            "file_id",
            "previous_file_id",
            is_identical.alias("identical"),
            F.size("new_body").alias("new_lines"),
            F.posexplode_outer(
                F.when(~is_identical, F.concat("new_body", "old_body"))
            ).alias("position", "line_text"),
        )
    )
    pair_keys = ["file_id", "previous_file_id", "identical"]
    line_delta = F.when(F.col("position") < F.col("new_lines"), 1).when(
        F.col("position").isNotNull(), -1
    )
    return (
        diff_lines.groupBy(*pair_keys, "line_text")
        .agg(F.sum(line_delta).alias("surplus"))
        .groupBy(pair_keys)
        .agg(
            F.sum(F.greatest("surplus", F.lit(0))).alias("lines_added"),
            F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("lines_removed"),
        )
    )


def find_unresolved_rejections(verdicts: DataFrame) -> DataFrame:
    """Return the file names whose latest version was rejected and still needs a redelivery from the vendor.

    ``stored_file_id`` is the last accepted version, if any, which remains in use until then.
    """
    version = F.struct("arrived_ts", "file_id", "verdict")
    is_accepted = F.col("verdict") == ACCEPTED
    return (
        verdicts.groupBy("feed", "file_name")
        .agg(
            F.max(version).alias("last"),
            F.count_if(~is_accepted).alias("rejected_drops"),
            F.max(F.when(is_accepted, version))["file_id"].alias("stored_file_id"),
        )
        .select("feed", "file_name", "last.*", "rejected_drops", "stored_file_id")
        .filter(~is_accepted)
    )


def compute_timeliness(verdicts: DataFrame) -> DataFrame:
    """Summarize, per feed and file date, when each file's first accepted version arrived and how many files had none."""
    group_keys = ["feed", "file_dt"]
    accepted_at = F.when(F.col("verdict") == ACCEPTED, F.col("arrived_ts"))
    file_stats = checkpoint(
        verdicts.filter("file_dt is not null")
        .groupBy(*group_keys, "file_name")
        .agg(F.count("*").alias("drops"), F.min(accepted_at).alias("ready_ts"))
    )
    daily_stats = file_stats.groupBy(group_keys).agg(
        F.sum("drops").alias("drop_count"),
        F.count("*").alias("name_count"),
        F.count_if(F.col("ready_ts").isNull()).alias("never_accepted"),
        F.min("ready_ts").alias("first_ready_ts"),
        F.ceil(F.count("ready_ts") / 2).alias("place"),
        F.max("ready_ts").alias("last_ready_ts"),
    )
    ranked = with_row_number(
        file_stats.filter("ready_ts is not null"),
        group_keys,
        ["ready_ts", "file_name"],
        "place",
    )
    medians = ranked.join(F.broadcast(daily_stats), [*group_keys, "place"], "left_semi")
    return daily_stats.join(
        medians.select(*group_keys, F.col("ready_ts").alias("median_ready_ts")),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "drop_count",
        "name_count",
        "never_accepted",
        "first_ready_ts",
        "median_ready_ts",
        "last_ready_ts",
    )
