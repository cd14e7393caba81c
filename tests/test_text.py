"""Tests for line, cell and value parsing against a pure-Python reference parser. Malformed lines are synthetic."""

from __future__ import annotations

import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parlane.functions import text
from parlane.functions.amounts import scaled_price
from parlane.functions.dates import load_time, row_date
from parlane.layouts import BOND, FEEDS
from parlane.operators.feed_rows import cleaned_rows
from parlane.operators.file_checks import line_error
from tests import awkward_tables as odd
from tests.builders import BOND_PATH, bond_line, bond_text, drop, create_df, price_line
from tests.comparison import assert_same_rows


def evaluate_column_function(spark, column_func, values, sql_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {sql_type}")
    return [
        result
        for _, result in sorted(
            df.select("place", column_func(F.col("value"))).collect()
        )
    ]


def reference_split_cells(line):
    if line.count('"') % 2:
        return None
    cells, rest = [], line + ","
    while rest:
        rest = rest.lstrip(" ")
        if not rest.startswith('"'):
            cell, _, rest = rest.partition(",")
        else:
            cell, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest.startswith('""')):
                cell = cell + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if not rest.startswith('",'):
                return None
            rest = rest[2:]
        cells.append(cell)
    return cells


def reference_parse_number(cell):
    try:
        return (
            float(cell)
            if set(cell) <= set("0123456789+-.eE ") and abs(float(cell)) < 1e18
            else None
        )
    except ValueError:
        return None


def reference_validate_line(line, feed):
    cells = reference_split_cells(line)
    if cells is None:
        return "open_quote", None
    if len(cells) > len(feed.fields):
        return "too_many_cells", None
    field_cells = zip(feed.fields, cells, strict=False)
    non_null_cells = {
        field: cell
        for field, cell in field_cells
        if cell not in ("", *text.NULL_TOKENS)
    }
    for field, cell in non_null_cells.items():
        if (
            field.is_numeric
            and reference_parse_number(cell.replace(",", "") if feed is BOND else cell)
            is None
        ):
            return "not_a_number", field.heading
    missing_required = [
        field.heading
        for field in feed.fields
        if field.required and field not in non_null_cells
    ]
    return ("missing_required", missing_required[0]) if missing_required else None


def generate_random_strings(alphabet, count, length_limit):
    rng = Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


def test_split_lines_ignores_single_trailing_newline(spark):
    expected = {"": [], "\n": [""], "a": ["a"], "a\r\nb\n": ["a", "b"]}
    expected |= {"a\n\n": ["a", ""], "a\r\r\nb\r": ["a\r", "b\r"]}
    assert evaluate_column_function(spark, text.split_lines, expected) == list(
        expected.values()
    )


def test_cell_parsing_matches_reference_on_fuzzed_lines(spark):
    lines = generate_random_strings(
        ['"', '"', ",", ",", " ", "a", "é", "\t", "\r", '""'], 20_000, 12
    )
    actual = evaluate_column_function(
        spark,
        lambda line: F.when(~text.is_malformed(line), text.split_cells(line)),
        lines,
    )
    assert actual == [reference_split_cells(line) for line in lines]

    valid_lines = [line for line in lines if reference_split_cells(line)]
    third_cells = evaluate_column_function(
        spark, lambda line: text.get_cell(line, 2), valid_lines
    )
    assert third_cells == [
        [*reference_split_cells(line), "", ""][2] for line in valid_lines
    ]


def test_very_long_lines_are_fully_parsed(spark):
    lines = ['"' + 'a""' * 100_000 + '",b', '"x",' * 100_000, " " * 200_000 + '"']
    cell_counts = evaluate_column_function(
        spark,
        lambda line: F.when(~text.is_malformed(line), F.size(text.split_cells(line))),
        lines,
    )
    assert cell_counts == [2, 100_001, None]
    spaced_text = "a" + " " * 200_000 + "b"
    assert evaluate_column_function(spark, text.clean_text, [spaced_text + " "]) == [
        spaced_text.upper()
    ]


def test_to_number_matches_reference_on_fuzzed_cells(spark):
    cells = (
        generate_random_strings("0123456789..+-eE d", 20_000, 8)
        + odd.INVALID_NUMBERS
        + ["1e-999999999", "1e999999999", "1\n"]
    )
    assert evaluate_column_function(spark, text.to_number, cells) == [
        reference_parse_number(cell) for cell in cells
    ]


def test_to_integer_truncates_toward_zero_and_preserves_precision(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "1,000": 1000,
        "1.5e3": 1500,
        "x": None,
        str(10**17 + 1): 10**17 + 1,
    }
    assert evaluate_column_function(
        spark, lambda cell: text.to_integer(cell, True), expected
    ) == list(expected.values())


def test_clean_text_trims_uppercases_and_clears_null_tokens(spark):
    expected = {
        "\xa0straße\t": "STRASSE",
        "null ": "",
        "n/A": "",
        "NULL": None,
        "na": "NA",
        "\t": "",
        None: None,
    }
    assert evaluate_column_function(spark, text.clean_text, expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_line_error_matches_reference_on_edge_case_cells(spark, feed):
    rng = Random(2)
    cells = [
        *odd.VALID_NUMBERS,
        *odd.INVALID_NUMBERS,
        *odd.VALID_TEXT,
        *odd.INVALID_TEXT,
        *text.NULL_TOKENS,
    ]
    cells += [
        "9" * 17,
        "9" * 18,
        "9" * 19,
        f'"{"999," * 6}9"',
        '"1,234.5"',
        *(f'"{token}"' for token in text.NULL_TOKENS),
    ]
    build_line = bond_line if feed is BOND else price_line
    lines = [build_line(**{name: cell}) for name in feed.field_names for cell in cells]
    for _ in range(3000):
        lines.append(
            build_line(
                **{name: rng.choice(cells) for name in rng.sample(feed.field_names, 3)}
            )
        )
    lines += [line[: rng.randrange(len(line))] for line in lines[:2000]]
    assert evaluate_column_function(
        spark, lambda line: line_error(line, feed), lines
    ) == [reference_validate_line(line, feed) for line in lines]


def test_row_date_requires_strict_format_and_valid_calendar_date(spark):
    valid = ["20240229", "02/29/2024", " 2024-02-29 "]
    invalid = [
        "20230229",
        "2/29/2024",
        "2024-02-29T00",
        "202402290",
        "\t20240229",
        "00000101",
        "",
        None,
    ]
    assert evaluate_column_function(spark, row_date, valid + invalid) == [
        date(2024, 2, 29)
    ] * len(valid) + [None] * len(invalid)


def test_load_time_is_new_york_local_time_truncated_to_seconds(spark):
    arrival_times = [
        datetime(2024, 3, 10, 6, 59, 59, 999_999),
        datetime(2024, 3, 10, 7),
    ]
    expected = [datetime(2024, 3, 10, 1, 59, 59), datetime(2024, 3, 10, 3)]
    assert (
        evaluate_column_function(spark, load_time, arrival_times, "timestamp_ntz")
        == expected
    )


def test_scaled_price_applies_decimal_rounding_before_and_after_scaling(spark):
    def reference_scale_price(amount):
        quantum = Decimal("1e-8")
        return (Decimal(repr(amount)).quantize(quantum, ROUND_HALF_UP) / 100).quantize(
            quantum, ROUND_HALF_UP
        )

    rng = Random(3)
    amounts = [99.12345678, 0.0, 9999999.99999999]
    for suffix in ("", "5", "495", "4949"):
        amounts += [float(f"{rng.uniform(-200, 200):.6f}{suffix}") for _ in range(2000)]
    assert evaluate_column_function(spark, scaled_price, amounts, "double") == [
        reference_scale_price(amount) for amount in amounts
    ]
    assert (
        evaluate_column_function(
            spark, scaled_price, [None, float("nan"), float("inf"), 1e7, -1e7], "double"
        )
        == [None] * 5
    )


def test_bond_rows_match_pandas_read_csv(spark):
    lines = [
        bond_line(f"c{i} ", convexity=token, accrual_amt=token)
        for i, token in enumerate(text.NULL_TOKENS)
    ]
    lines += ["", 'short, 1.5, .25, -12.7, 4, 5, "1,234.50", "1,000"']
    content = bond_text(lines)
    body = io.StringIO("\n".join(content.splitlines()[BOND.banner_lines : -1]))
    pdf = pd.read_csv(
        body, thousands=",", skipinitialspace=True, dtype={"Accrual": str}
    )
    pdf = pdf.assign(
        CUSIP9=pdf["CUSIP9"].str.strip().str.upper(), OAS=pdf["OAS"].astype(int)
    )
    actual_df = cleaned_rows(
        create_df(spark, "landing_files", [drop(1, BOND_PATH, content)]), BOND
    )
    assert_same_rows(
        actual_df.select(BOND.field_names).collect(),
        pdf.astype(object).where(pdf.notna(), None).values,
    )
