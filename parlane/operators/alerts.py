"""Convert failed checks into alert rows for downstream consumers of the check results table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.operators.file_checks import ACCEPTED, UNREADABLE

ALERT_KEY = ("stage", "subject", "file_id", "rule")

_RULE_DESCRIPTIONS = {
    UNREADABLE: "it can't be read as the agreed comma-separated layout",
    "no_expected_date": "its name gives no date with a previous trading day",
    "date_mismatch": "its pricing date isn't the one that its name calls for",
    "empty": "it has no data lines",
    "column_count": "it has the wrong number of columns",
    "column_names": "its columns are misnamed or out of order",
    "missing_text": "a required text cell is missing",
    "bad_price": "a price is zero or missing",
    "duplicate_key": "a CUSIP would be delivered twice for one date",
}


def build_file_alerts(verdicts: DataFrame) -> DataFrame:
    """Build one alert per rejected file."""
    rejected_files = verdicts.filter(F.col("verdict") != ACCEPTED)
    stage = F.concat("feed", F.lit("_file"))
    return _build_alerts(
        rejected_files, stage, F.col("file_path"), F.col("file_id"), "Rejected %s: %s."
    )


def build_run_alerts(verdicts: DataFrame) -> DataFrame:
    """Build one alert per run date blocked by invalid data. Runs that are only missing data raise no alert."""
    blocked_runs = (
        verdicts.filter(F.col("verdict").isin("bad_price", "duplicate_key"))
        .select("run_dt", "verdict")
        .distinct()
    )
    null_file_id = F.lit(None).cast("bigint")
    return _build_alerts(
        blocked_runs,
        F.lit("export"),
        F.col("run_dt").cast("string"),
        null_file_id,
        "Stopped the run of %s: %s.",
    )


def _build_alerts(
    failures: DataFrame, stage: Column, subject: Column, file_id: Column, template: str
) -> DataFrame:
    rule = F.col("verdict")
    descriptions = F.create_map(
        *(F.lit(text) for pair in _RULE_DESCRIPTIONS.items() for text in pair)
    )
    return failures.select(
        stage.alias("stage"),
        subject.alias("subject"),
        file_id.alias("file_id"),
        rule.alias("rule"),
        F.when(rule == UNREADABLE, "critical")
        .otherwise("condition_error")
        .alias("severity"),
        F.format_string(template, subject, descriptions[rule]).alias("message"),
    )
