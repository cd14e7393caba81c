"""Validation checks that a vendor file must pass before any of its rows are stored.

Each file is validated independently as a single row, so no shuffle is needed and an invalid file never
blocks other files from loading.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.functions.dates import row_date
from parlane.functions.expressions import (
    evaluate_once,
    built_once,
    int_array_literal,
    string_array_literal,
)
from parlane.functions.text import (
    NULL_TOKENS,
    get_cell,
    is_malformed,
    is_missing,
    split_cells,
    to_number,
)
from parlane.layouts import BOND, FEEDS, PRICE, Feed, Field
from parlane.operators.calendar import run_windows
from parlane.sources.vendor_files import has_known_columns, numbered_lines, parse_files

ACCEPTED = "accepted"
UNREADABLE = "unreadable"

_ROW_DATE_POSITION = PRICE.field_names.index("pricing_dt")


def validate_files(
    files: DataFrame, feed: Feed, calendar: DataFrame | None
) -> DataFrame:
    """Parse a feed's files and add a validation ``verdict``. Only the bond feed requires the calendar."""
    return (
        validate_bond_files(files, calendar)
        if feed is BOND
        else validate_price_files(files)
    )


def validate_bond_files(files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Parse and validate bond files, adding ``expected_dt``, ``data_lines``, ``pricing_dates`` and ``verdict``.

    The verdict is 'accepted' or the first failed check: 'unreadable', 'no_expected_date', 'date_mismatch',
    'empty', 'column_count' or 'column_names'. Values are validated only if the header matches the schema.
    """
    return with_expected_date(parse_files(files, BOND), calendar).withColumns(
        _bond_validation_columns()
    )


def validate_price_files(files: DataFrame) -> DataFrame:
    """Parse and validate price files, adding ``first_row_dt``, ``data_lines``, ``pricing_dates`` and ``verdict``.

    The verdict is 'accepted' or the first failed check: 'unreadable', 'empty', 'missing_text' or 'date_mismatch'.
    Only the first data line must match the date in the file name.
    """
    validation_cols, verdict = _price_validation_columns()
    return (
        parse_files(files, PRICE)
        .withColumns(validation_cols)
        .withColumn("verdict", verdict)
        .drop("faults")
    )


def with_expected_date(bond_files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``expected_dt``: a bond file reports on the trading day before the date in its name."""
    expected_dates = run_windows(calendar).select(
        F.col("run_dt").alias("file_dt"), "expected_dt"
    )
    return bond_files.join(F.broadcast(expected_dates), "file_dt", "left")


def pricing_date_error() -> Column:
    """Return the rejection reason for a bond file's banner date, or null if it matches the expected date."""
    expected = F.col("expected_dt")
    return F.when(expected.isNull(), "no_expected_date").when(
        ~expected.eqNullSafe(F.col("banner_dt")), "date_mismatch"
    )


def line_date(line: Column) -> Column:
    """Parse the row date from a well-formed price line."""
    return evaluate_once(get_cell(line, _ROW_DATE_POSITION), row_date)


def find_invalid_lines(files: DataFrame) -> DataFrame:
    """Return the data lines that cause a file to be rejected, with their ``fault`` and ``column_name``."""

    def find_for_feed(feed: Feed) -> DataFrame:
        lines = numbered_lines(
            parse_files(files, feed), only_if=has_known_columns()
        ).filter(F.col("role") == "data")
        error_cols = F.inline(
            F.array_compact(F.array(line_error(F.col("line_text"), feed)))
        )
        return lines.select("file_id", "file_path", "line_no", error_cols, "line_text")

    bond_lines, price_lines = map(find_for_feed, FEEDS)
    return bond_lines.unionByName(price_lines)


def line_error(line: Column, feed: Feed) -> Column:
    """Return a data line's first error (``fault``) and leftmost affected ``column_name``, or null if it is valid."""

    def make_error(code: str, position: Column) -> Column:
        return F.struct(
            F.lit(code).alias("fault"),
            F.get(string_array_literal(feed.headings), position).alias("column_name"),
        )

    def find_first_error(
        code: str, positions: list[int], is_invalid: Callable[[Column], Column]
    ) -> Column:
        invalid_positions = F.filter(int_array_literal(positions), is_invalid)
        return F.get(
            F.transform(invalid_positions, lambda position: make_error(code, position)),
            0,
        )

    def is_invalid_number(cell: Column) -> Column:
        return to_number(cell, feed.groups_digits).isNull() & ~is_missing(cell)

    def find_cell_error(cells: Column) -> Column:
        return F.coalesce(
            F.when(
                F.size(cells) > len(feed.fields),
                make_error("too_many_cells", null_position),
            ),
            find_first_error(
                "not_a_number",
                numeric_positions,
                lambda i: is_invalid_number(F.get(cells, i)),
            ),
            find_first_error(
                "missing_required",
                required_positions,
                lambda i: is_missing(F.get(cells, i)),
            ),
        )

    null_position = F.lit(None).cast("int")
    numeric_positions = [
        position for position, field in enumerate(feed.fields) if field.is_numeric
    ]
    required_positions = [
        position for position, field in enumerate(feed.fields) if field.required
    ]
    full_check = F.when(
        is_malformed(line), make_error("open_quote", null_position)
    ).otherwise(evaluate_once(split_cells(line), find_cell_error))
    return F.when(~line.rlike(_fast_path_line_pattern(feed)), full_check)


@built_once
def _bond_validation_columns() -> dict[str, Column]:
    header = F.col("header")
    has_line_error = F.exists("body", lambda line: line_error(line, BOND).isNotNull())
    has_format_error = F.exists(
        "body",
        lambda line: is_malformed(line) | (F.size(split_cells(line)) > F.size(header)),
    )
    has_invalid_line = F.when(has_known_columns(), has_line_error).otherwise(
        has_format_error
    )
    verdict = F.coalesce(
        F.when(
            ~F.is_valid_utf8("content") | header.isNull() | has_invalid_line, UNREADABLE
        ),
        pricing_date_error(),
        F.when(F.size("body") == 0, "empty")
        .when(F.size(header) != len(BOND.fields), "column_count")
        .when(~has_known_columns(), "column_names")
        .otherwise(ACCEPTED),
    )
    return {
        "data_lines": F.size("body").cast("bigint"),
        "pricing_dates": F.array("banner_dt"),
        "verdict": verdict,
    }


@built_once
def _price_validation_columns() -> tuple[dict[str, Column], Column]:
    date_cells = F.array_distinct(
        F.transform("body", lambda line: get_cell(line, _ROW_DATE_POSITION))
    )
    validation_cols = {
        "first_row_dt": evaluate_once(
            F.get("body", 0), lambda line: F.when(~is_malformed(line), line_date(line))
        ),
        "data_lines": F.size("body").cast("bigint"),
        "pricing_dates": F.array_distinct(F.transform(date_cells, row_date)),
        "faults": F.array_compact(
            F.transform("body", lambda line: line_error(line, PRICE))
        ),
    }
    has_invalid_line = F.exists(
        "faults", lambda error: error["fault"] != "missing_required"
    )
    verdict = (
        F.when(~F.is_valid_utf8("content") | has_invalid_line, UNREADABLE)
        .when(F.size("body") == 0, "empty")
        .when(F.size("faults") > 0, "missing_text")
        .when(F.col("first_row_dt") == F.col("file_dt"), ACCEPTED)
        .otherwise("date_mismatch")
    )
    return validation_cols, verdict


def _fast_path_line_pattern(feed: Feed) -> str:
    """Build a regex matching nearly all valid lines and no invalid ones, so matches can skip cell splitting."""
    null_pattern = "|".join(map(re.escape, NULL_TOKENS))
    number_pattern = r"-?[0-9]{1,17}+(?:\.[0-9]*+)?+ *+"
    grouped_number_pattern = (
        r'|"-?[0-9][0-9,]{0,16}+(?:\.[0-9]*+)?+"' if feed.groups_digits else ""
    )

    def build_cell_pattern(field: Field) -> str:
        value_pattern = (
            number_pattern + grouped_number_pattern
            if field.is_numeric
            else r'[^",]++|"(?:[^"]++|"")++"'
        )
        if field.required:
            return rf' *+(?!"?(?:{null_pattern})"?(?:,|\z))(?:{value_pattern})'
        return rf" *+(?>(?:{value_pattern}|{null_pattern}|)(?=,|\z))"

    return rf"\A{','.join(map(build_cell_pattern, feed.fields))}\z"
