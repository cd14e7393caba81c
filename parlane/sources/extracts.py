"""Parse CSV extracts stored one per row. Each has a header on line 1 and no banner or footer.

Spark's CSV reader applies one header to all files in a scan. This module parses each extract with its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.functions.expressions import evaluate_once, string_array_literal
from parlane.functions.paths import detect_vendor
from parlane.functions.text import is_blank, is_malformed, split_cells, split_lines
from parlane.layouts import Feed
from parlane.sources.vendor_files import explode_lines


def parse_extracts(extracts_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the extracts whose path matches the feed's vendor (case-insensitive), with their parsed ``header``."""
    first_line = F.regexp_extract("content", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
    header = evaluate_once(
        first_line, lambda line: F.when(~is_malformed(line), split_cells(line))
    )
    return extracts_df.filter(
        detect_vendor(F.lower("file_path")) == feed.name
    ).withColumn("header", header)


def has_exact_header(feed: Feed) -> Column:
    """Check whether a parsed extract's header exactly matches the feed's columns, in order."""
    return F.col("header").eqNullSafe(string_array_literal(feed.headings))


def align_cells_by_header(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per well-formed data line, with its ``cells`` in the feed's column order.

    ``places`` holds the 1-based position of each column's first occurrence in the header. A column
    missing from the header gets position 0 and a null cell.
    """
    header = F.coalesce("header", F.array())
    line = F.col("line_text")
    positions = F.transform(
        string_array_literal(feed.headings),
        lambda name: F.array_position(header, name).cast("int"),
    )
    cells = evaluate_once(
        split_cells(line),
        lambda values: F.transform("places", lambda pos: F.get(values, pos - 1)),
    )
    return (
        parsed_df.select(
            "extract_id",
            positions.alias("places"),
            split_lines(F.col("content")).alias("lines"),
        )
        .transform(explode_lines, "lines")
        .filter((F.col("position") > 0) & ~is_blank(line) & ~is_malformed(line))
        .select(
            "extract_id",
            (F.col("position") + 1).alias("line_no"),
            "places",
            cells.alias("cells"),
        )
    )
