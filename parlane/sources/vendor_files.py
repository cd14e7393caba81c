"""Parse vendor files, one per row, into banner, header, data lines and footer.

The input has ``file_id``, ``file_path``, ``arrived_ts`` and ``content``. Everything that depends on
line order is computed within the file's row, so parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.functions import paths
from parlane.functions.dates import US_DATE_FORMAT, parse_date
from parlane.functions.expressions import (
    evaluate_once,
    built_once,
    string_array_literal,
)
from parlane.functions.text import is_blank, is_malformed, split_cells, split_lines
from parlane.layouts import BOND, Feed


def route_files(files: DataFrame) -> DataFrame:
    """Add the columns derived from the file path: ``feed``, ``file_name``, ``file_dt`` and ``inv_source_cd``."""
    feed_and_name, date_and_code = _routing_columns()
    return files.withColumns(feed_and_name).withColumns(date_and_code)


def parse_files(files: DataFrame, *feeds: Feed) -> DataFrame:
    """Route the files, filter to the given feeds and add these columns:

    - ``lines``: all lines. The last one is treated as the footer, regardless of its content.
    - ``header_no``: the header's 1-based line number; null if there is no header.
    - ``header``: the header's cells; null if it is missing or malformed.
    - ``body``: the data lines, which are the non-blank lines between header and footer.
    - ``banner_dt``: the pricing date in a bond file's banner.
    """
    parsed_files = route_files(files).filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )
    for columns in _section_columns():
        parsed_files = parsed_files.withColumns(columns)
    return parsed_files


def has_known_columns() -> Column:
    """Check whether a parsed file can be read by position: always for prices, only if the header matches for bonds."""
    return ~_is_bond() | F.col("header").eqNullSafe(string_array_literal(BOND.headings))


def numbered_lines(parsed_files: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Return one row per line, with ``file_id``, ``file_path``, ``line_no``, ``role`` and ``line_text``."""
    lines = F.col("lines") if only_if is None else F.when(only_if, F.col("lines"))
    line_no = F.col("position") + 1
    role = (
        F.when(line_no == F.col("line_count"), "footer")
        .when(_is_bond() & (line_no <= BOND.banner_lines), "banner")
        .when(line_no == F.col("header_no"), "header")
        .when(is_blank(F.col("line_text")), "blank")
        .otherwise("data")
    )
    exploded = explode_lines(
        parsed_files.withColumn("line_count", F.size("lines")), lines
    )
    return exploded.select(
        "file_id",
        "file_path",
        line_no.alias("line_no"),
        role.alias("role"),
        "line_text",
    )


def explode_lines(files: DataFrame, lines: Column | str) -> DataFrame:
    """Explode an array of lines into rows with a 0-based ``position`` and the ``line_text``."""
    # An inner explode makes Spark add a filter on the array's size, which would split each file twice.
    exploded = files.select(
        "*", F.posexplode_outer(lines).alias("position", "line_text")
    )
    return exploded.filter(F.col("position").isNotNull())


@built_once
def _routing_columns() -> list[dict[str, Column]]:
    path, feed = F.col("file_path"), F.col("feed")
    return [
        {"feed": paths.detect_feed(path), "file_name": paths.file_name(path)},
        {
            "file_dt": paths.extract_file_date(feed, F.col("file_name")),
            "inv_source_cd": paths.source_code(feed, path),
        },
    ]


@built_once
def _section_columns() -> list[dict[str, Column]]:
    lines = F.col("lines")
    header_no = F.col("header_no")
    header = evaluate_once(
        F.get(lines, header_no - 1),
        lambda line: F.when(~is_malformed(line), split_cells(line)),
    )
    after_header = F.slice(lines, header_no + 1, F.size(lines) - header_no - 1)
    body = F.coalesce(F.filter(after_header, lambda line: ~is_blank(line)), F.array())
    return [
        {"lines": split_lines(F.col("content"))},
        {"header_no": _header_number(lines)},
        {
            "header": header,
            "body": body,
            "banner_dt": F.when(_is_bond(), _banner_date(lines)),
        },
    ]


def _is_bond() -> Column:
    return F.col("feed") == BOND.name


def _header_number(lines: Column) -> Column:
    candidates = F.transform(
        lines, lambda line, position: (position >= BOND.banner_lines) & ~is_blank(line)
    )
    header_no = F.when(
        _is_bond(), F.array_position(candidates, True).cast("int")
    ).otherwise(1)
    return evaluate_once(
        header_no,
        lambda line_no: F.when((line_no > 0) & (line_no < F.size(lines)), line_no),
    )


def _banner_date(lines: Column) -> Column:
    raw_pricing_date = F.get(F.split(F.get(lines, 2), ","), 1)
    return parse_date(F.replace(raw_pricing_date, F.lit(" ")), US_DATE_FORMAT)
