"""Parse raw data lines into typed, cleaned rows matching the stored table schemas."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlane.functions import text
from parlane.functions.dates import (
    ISO_DATE_FORMAT,
    load_time,
    parse_date,
    row_date,
    timestamp_ntz_literal,
)
from parlane.functions.expressions import built_once, int_array_literal
from parlane.layouts import ANALYTICS, BOND, FILE_NAME_COLUMN, FILE_PATH_COLUMN, Feed
from parlane.sources.extracts import align_cells_by_header
from parlane.sources.vendor_files import explode_lines, parse_files

CellParser = Callable[[Column], Column]


def cleaned_rows(
    accepted_files: DataFrame, feed: Feed, lines_per_chunk: int | None = None
) -> DataFrame:
    """Parse each data line of validated files into a row with the stored schema plus ``file_id``.

    Strings are trimmed and upper-cased; integers are truncated toward zero and default to 0. Bond rows use
    the banner date; price rows keep their own. Files longer than ``lines_per_chunk`` are split across tasks.
    """
    parsed_files = parse_files(accepted_files, feed)
    if lines_per_chunk:
        is_large = F.size("body") > lines_per_chunk
        chunk_id = F.floor(F.col("position") / lines_per_chunk)
        chunked_lines = _lines_with_lineage(
            parsed_files.filter(is_large), feed
        ).repartition(FILE_NAME_COLUMN, chunk_id)
        lines = _lines_with_lineage(parsed_files.filter(~is_large), feed).union(
            chunked_lines
        )
    else:
        lines = _lines_with_lineage(parsed_files, feed)
    rows = _parse_cells(
        lines.withColumn("cells", _split_line_cells()), feed, _validated_parsers
    )
    return rows.selectExpr(*feed.stored_columns, "file_id")


def lenient_rows(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse data lines leniently: skip malformed lines, keep raw text and convert invalid numbers to null.

    All bond analytics are doubles, price rows use the date in the file name, and no load is marked as manual.
    """
    lines = (
        _lines_with_lineage(parse_files(files, feed), feed)
        .filter(~text.is_malformed(F.col("line_text")))
        .withColumns(
            {"cells": _split_line_cells(), "inv_source_cd": F.lit(feed.source_code)}
        )
    )
    return _parse_cells(lines, feed, _lenient_parsers).selectExpr(
        *feed.stored_columns, "file_id"
    )


def parse_extracts_as_text(
    parsed_extracts: DataFrame, feed: Feed, run_ts: datetime
) -> DataFrame:
    """Map extract columns to the stored column names by header, keeping raw text and parsing only ISO dates."""
    return (
        _parse_cells(align_cells_by_header(parsed_extracts, feed), feed, _text_parsers)
        .selectExpr("extract_id", *feed.field_names)
        .withColumns(
            {
                "load_ts": timestamp_ntz_literal(run_ts),
                "inv_source_cd": F.lit(feed.source_code),
            }
        )
    )


def conform_extracts(parsed_extracts: DataFrame, feed: Feed) -> DataFrame:
    """Apply the vendor file cleaning rules to extract lines. Columns missing from the header are null."""
    rows = _parse_cells(
        align_cells_by_header(parsed_extracts, feed), feed, _cleaning_parsers
    )
    field_exprs = (
        f"if(places[{i}] > 0, {name}, null) as {name}"
        for i, name in enumerate(feed.field_names)
    )
    return rows.selectExpr("extract_id", "line_no", *field_exprs)


def _cleaning_parsers(feed: Feed) -> dict[str, CellParser]:
    parsers_by_type = {
        "string": text.clean_text,
        "date": row_date,
        "double": lambda cell: text.to_number(cell, feed.groups_digits),
        "bigint": lambda cell: F.coalesce(
            text.to_integer(cell, feed.groups_digits), F.lit(0)
        ),
    }
    return {field.name: parsers_by_type[field.type] for field in feed.fields}


def _validated_parsers(feed: Feed) -> dict[str, CellParser]:
    double_cols = (field.name for field in feed.fields if field.type == "double")
    return _cleaning_parsers(feed) | dict.fromkeys(double_cols, text.checked_number)


def _lenient_parsers(feed: Feed) -> dict[str, CellParser]:
    def to_double(cell: Column) -> Column:
        return text.to_number(cell, feed.groups_digits)

    fields = (field for field in feed.fields if field.type != "date")
    return {
        field.name: (
            to_double if field.is_numeric or field.name in ANALYTICS else text.raw_text
        )
        for field in fields
    }


def _text_parsers(feed: Feed) -> dict[str, CellParser]:
    def parse_iso_date(cell: Column) -> Column:
        return parse_date(cell, ISO_DATE_FORMAT)

    return {
        field.name: parse_iso_date if field.type == "date" else text.raw_text
        for field in feed.fields
    }


def _lines_with_lineage(parsed_files: DataFrame, feed: Feed) -> DataFrame:
    return explode_lines(
        parsed_files.select(*_lineage_columns(feed), "file_id", "body"), "body"
    )


@built_once
def _lineage_columns(feed: Feed) -> list[Column]:
    return [
        F.col("inv_source_cd"),
        F.col("file_name").alias(FILE_NAME_COLUMN),
        F.col("banner_dt" if feed is BOND else "file_dt").alias("pricing_dt"),
        F.col("file_path").alias(FILE_PATH_COLUMN),
        load_time("arrived_ts").alias("load_ts"),
    ]


@built_once
def _split_line_cells() -> Column:
    return text.split_cells(F.col("line_text"))


def _parse_cells(
    lines: DataFrame, feed: Feed, readers_of: Callable[[Feed], dict[str, CellParser]]
) -> DataFrame:
    """Add a column for each field that has a parser, reading it by position from ``cells``."""
    arrays, columns = _cell_columns(feed, readers_of)
    return lines.withColumns(arrays).withColumns(columns)


@built_once
def _cell_columns(
    feed: Feed, readers_of: Callable[[Feed], dict[str, CellParser]]
) -> list[dict[str, Column]]:
    """Build parsing expressions, grouping columns into one array per parser so each appears once in the plan."""
    names_by_parser: dict[CellParser, list[str]] = {}
    for name, parser in readers_of(feed).items():
        names_by_parser.setdefault(parser, []).append(name)

    def parse_fields(parser: CellParser, names: list[str]) -> Column:
        return F.transform(
            int_array_literal(map(feed.field_names.index, names)),
            lambda i: parser(F.get("cells", i)),
        )

    arrays, columns = {}, {}
    for parser_index, (parser, names) in enumerate(names_by_parser.items()):
        arrays[f"values_{parser_index}"] = parse_fields(parser, names)
        columns |= {
            name: F.expr(f"values_{parser_index}[{position}]")
            for position, name in enumerate(names)
        }
    return [arrays, columns]
