"""Options and helpers for lossless round trips through CSV files with a header row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = _CSV_DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reads both nulls and empty strings as null, matching a recipient's CSV reader.
PLAIN_READ_OPTIONS = _CSV_DIALECT | {"multiLine": "true"}

# Distinguishes quoted from unquoted empty cells by using a Unicode noncharacter as the only null token.
EXACT_READ_OPTIONS = PLAIN_READ_OPTIONS | {"nullValue": "\uffff"}


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls and decimal scale."""
    positional_names = [f"c{position}" for position in range(len(df.columns))]
    return (
        df.toDF(*positional_names)
        .selectExpr(*map(_cast_to_string_sql, positional_names))
        .toDF(*df.columns)
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that writes a header, escapes quotes by doubling and preserves surrounding whitespace."""
    return cast_to_strings(df).write.format("csv").options(**_WRITE_OPTIONS)


def csv_line(columns: Sequence[str]) -> Column:
    """Serialize the given columns to a CSV line in the same format as ``csv_writer``."""
    return F.to_csv(
        F.expr(f"struct({', '.join(map(_cast_to_string_sql, columns))})"),
        _WRITE_OPTIONS | {"header": "false"},
    )


def _cast_to_string_sql(name: str) -> str:
    # Unlike cast, try_cast formats decimals without scientific notation regardless of ANSI mode.
    return f"try_cast({name} as string)"
