"""Tests for views, text exports, published tables and compaction."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from parlane.jobs.publishing import compact_prices, register_views, run_sql
from parlane.layouts import DELIVERY_COLUMNS
from parlane.operators.delivery import build_delivery_base, drop_internal_columns
from parlane.plans import exports, loads
from parlane.plans.views_sql import DELIVERY_BASE
from parlane.sinks.warehouse import Warehouse
from parlane.sources.tables import Tables
from tests.builders import price, write_rows
from tests.comparison import assert_same_rows, assert_same_tables, sql_rows


def test_delivery_base_round_trips_through_text_export(spark, data_dir):
    def format_expected(value):
        if value is None or value == "":
            return None
        return (
            value
            if isinstance(value, float | str)
            else f"{value:d}" if isinstance(value, int) else f"{value:.8f}"
        )

    text_columns = {
        "pricing_date",
        "cusip9",
        "prices",
        "oas_bps",
        "accrual_amt",
        "par_value",
    }
    actual_rows = [
        [
            text if name in text_columns or text is None else float(text)
            for name, text in row.asDict().items()
        ]
        for row in exports.delivery_text_round_trip(spark, data_dir).collect()
    ]
    expected_rows = sql_rows(
        data_dir, f"SELECT {', '.join(DELIVERY_COLUMNS)} FROM ({DELIVERY_BASE})"
    )
    assert_same_rows(
        actual_rows, (map(format_expected, row) for row in expected_rows), tolerance=0
    )


def test_drop_internal_columns_raises_on_missing_column(spark, awkward_dir):
    base = build_delivery_base(*Tables(spark, awkward_dir).feeds)
    with pytest.raises(ValueError, match="trading_day_num"):
        drop_internal_columns(base.withColumnRenamed("trading_day_num", "day_no"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_run_sql_as_text_preserves_nulls_decimal_scale_and_column_names(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    result = run_sql(
        spark,
        "SELECT cast(0 AS decimal(15,8)) AS `a.b`, -7 AS x, int(null) AS x",
        all_text=True,
    )
    assert result.columns == ["a.b", "x", "x"]
    assert result.collect() == [("0.00000000", "-7", None)]


def test_every_registered_view_can_be_queried(spark, awkward_dir):
    for name in register_views(Tables(spark, awkward_dir).feeds):
        assert not run_sql(spark, f"SELECT * FROM {name}").isEmpty()


def test_compaction_preserves_rows_and_is_idempotent(spark, awkward_dir, warehouse):
    prices = Tables(spark, awkward_dir).prices
    live, archive = compact_prices(prices, warehouse)
    assert_same_tables(live.union(archive).toArrow(), prices.toArrow())
    assert len(live.inputFiles()) == live.select("pricing_dt").distinct().count()
    assert compact_prices(live, warehouse)[1].isEmpty()


def test_overwrite_removes_only_versions_written_by_same_job(spark, warehouse):
    Warehouse(spark, warehouse.files.folder).overwrite("numbers", spark.range(1))
    for size in range(2, 6):
        assert warehouse.overwrite("numbers", spark.range(size)).count() == size
    assert [int(path[-1]) for path in warehouse.files.glob("numbers/*")] == [1, 4, 5]
    with pytest.raises(KeyError):
        warehouse.files.release("numbers")


def test_failed_upsert_leaves_table_unchanged(spark, warehouse):
    warehouse.upsert(
        "pairs", spark.sql("VALUES (1, 'a'), (2, 'b') t(key, value)"), ["key"]
    )
    with pytest.raises(Exception, match="executor lost"):
        warehouse.upsert(
            "pairs",
            spark.sql("SELECT 1 AS key, string(raise_error('executor lost')) AS value"),
            ["key"],
        )
    merged = warehouse.upsert(
        "pairs", spark.sql("VALUES (2, null), (3, 'c') t(key, value)"), ["key"]
    )
    assert sorted(merged.collect()) == [(1, "a"), (2, None), (3, "c")]


def test_republishing_adds_only_new_rows(spark, tmp_path):
    write_rows(tmp_path / "bond_analytics.parquet", "bond_analytics", [])
    old_row = price(date(2023, 12, 1), "A")
    new_row = price(date(2024, 1, 2), "A")
    for rows in ([old_row], [old_row, old_row, new_row, price(None, "B")]):
        write_rows(tmp_path / "security_prices.parquet", "security_prices", rows)
        published = loads.publish_feed_tables(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert dict(published.select("pricing_dt", "row_count").collect()) == Counter(
            row["pricing_dt"] for row in rows
        )


def test_database_cannot_be_shared_by_two_folders(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)
