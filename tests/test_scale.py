"""Scalability tests: partition and column pruning, broadcast size limits and data skew handling."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime
from itertools import starmap
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from parlane import execution
from parlane.analytics import portfolios, value_at_risk
from parlane.execution import broadcast_if_small, materialize_control_table
from parlane.jobs.ingest import ingest, bootstrap_feed_tables
from parlane.layouts import BOND, PRICE, SECURITY_DAY_KEYS
from parlane.operators import runs, skew
from parlane.operators.calendar import single_run, with_run_schedule
from parlane.operators.latest import latest_load_rows, with_superseded_flag
from parlane.plans import landing
from parlane.session import get_shared_folder
from parlane.sinks.feed_table import FeedTable
from parlane.sinks.warehouse import is_clustered, several_open_files
from parlane.sources.tables import Tables
from tests.builders import (
    bond,
    drop,
    create_df,
    price,
    price_line,
    price_text,
    write_rows,
)
from tests.comparison import assert_same_rows, physical_plan, shuffled_rows

# Simulate terabyte-scale behavior on a few megabytes: disable automatic broadcast joins and split skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def holdings(spark) -> DataFrame:
    """Return 90,000 rows for a single date, skewed so that a third share one CUSIP."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "date '2024-01-02' as pricing_dt",
        "if(id % 3 = 0, 'HOT', string(id % 1000)) as cusip_id",
        "md5(string(id)) as portfolio_id",
        "timestamp_ntz '2024-01-03' + make_dt_interval(int(id % 7)) as load_ts",
    )


@pytest.fixture
def december(spark) -> DataFrame:
    """Return a month of varying prices for two portfolios (one with a null ID) holding the same six issuers."""
    lots = [
        price(
            date(2023, 12, day),
            f"I{issuer}",
            100 + day * issuer % 7 / 4,
            portfolio_id=portfolio_id,
        )
        for day in range(1, 32)
        for issuer in range(1, 7)
        for portfolio_id in ("P1", None)
    ]
    return create_df(spark, PRICE.table, lots)


@pytest.fixture
def one_day(spark) -> tuple[DataFrame, DataFrame]:
    """Return bond and price DataFrames for 600 securities on 2 January."""
    keys = [(date(2024, 1, 2), f"C{i}") for i in range(600)]
    return create_df(spark, BOND.table, starmap(bond, keys)), create_df(
        spark, PRICE.table, starmap(price, keys)
    )


@pytest.fixture
def next_run(spark, calendar) -> DataFrame:
    return runs.with_unbounded_as_of(
        with_run_schedule(single_run(spark, date(2024, 1, 3)), calendar)
    )


def test_daily_export_prunes_partitions_and_columns(spark, awkward_dir, warehouse):
    bonds, prices, calendar = Tables(spark, awkward_dir).feeds
    table = FeedTable(warehouse, PRICE)
    table.start_from(prices)
    run = runs.with_unbounded_as_of(
        with_run_schedule(single_run(spark, date(2024, 1, 2)), calendar)
    )
    plan = physical_plan(runs.build_security_snapshots(run, bonds, table.read()))
    assert re.search(
        r"PartitionFilters: .*pricing_dt#\d+ IN \(2023-12-29,2024-01-01\)", plan
    )
    assert "In(pricing_dt, [2023-12-29,2024-01-01])" in plan
    assert (
        "security_nm" not in plan
        and "krd_01m" not in plan
        and "NestedLoopJoin" not in plan
    )


def test_routing_prunes_content_and_validation_avoids_shuffle(
    spark, awkward_dir, configure
):
    assert "content" not in physical_plan(landing.file_routing(spark, awkward_dir))
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    assert "Exchange" not in physical_plan(
        landing.price_file_verdicts(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "keep",
    [
        latest_load_rows,
        lambda df: skew.semi_join(df, df.filter("portfolio_id < '1'"), "cusip_id"),
    ],
    ids=["latest load", "key match"],
)
def test_aqe_splits_skewed_partition_in_filtering_join(holdings, configure, keep):
    configure(LARGE_SCALE_CONF)
    filtered = keep(holdings)
    filtered.collect()
    assert "skew=true" in physical_plan(filtered)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_partitions_and_matches_unsalted_join(
    holdings, configure, how
):
    configure({"spark.sql.adaptive.enabled": "false"})
    security_counts = (
        holdings.groupBy(*SECURITY_DAY_KEYS).count().filter("cusip_id not like '1%'")
    )
    hot_keys = skew.find_hot_securities(holdings, rows_per_salt=100)
    assert hot_keys.collect() == [("HOT", 300)]
    salted = skew.salted_join_by_security(
        holdings, security_counts, SECURITY_DAY_KEYS, hot_keys, how
    )
    unsalted = holdings.join(security_counts, list(SECURITY_DAY_KEYS), how)
    assert salted.exceptAll(unsalted).isEmpty() and unsalted.exceptAll(salted).isEmpty()
    partition_sizes = [
        size for _, size in salted.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_row_numbers_are_consecutive_across_range_partitions_of_hot_key(
    holdings, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = ["load_ts", "portfolio_id"]
    numbered = skew.with_row_number(holdings, ["cusip_id"], order_by, "number")
    expected = F.row_number().over(Window.partitionBy("cusip_id").orderBy(order_by))
    assert (
        numbered.withColumn("expected", expected).filter("number = expected").count()
        == holdings.count()
    )


def test_requests_with_same_visible_loads_share_one_snapshot(spark, calendar):
    day = date(2024, 1, 2)
    reload_ts = datetime(2024, 1, 3, 9)
    bonds = create_df(spark, BOND.table, [bond(day, "A")])
    prices = create_df(
        spark, PRICE.table, [price(day, "A"), price(day, "A", load_ts=reload_ts)]
    )
    requests = spark.range(1440).selectExpr(
        "date '2024-01-03' as run_dt",
        "timestamp_ntz '2024-01-03' + make_dt_interval(0, 0, int(id)) as as_of_ts",
    )
    aligned = runs.as_of_last_load(with_run_schedule(requests, calendar), bonds, prices)
    assert sorted(aligned.groupBy("as_of_ts").count().collect()) == [
        (datetime(2024, 1, 2, 20), 540),
        (reload_ts, 900),
    ]
    assert runs.build_security_snapshots(aligned, bonds, prices).count() == 2


def test_control_table_is_local_only_within_row_limit(spark):
    assert materialize_control_table(spark.range(10), max_rows=10).isLocal()
    large_table = materialize_control_table(spark.range(11), max_rows=10)
    assert not large_table.isLocal() and large_table.count() == 11


def test_table_is_broadcast_only_within_row_limit(spark, configure):
    configure(LARGE_SCALE_CONF)
    for size, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        assert strategy in physical_plan(
            spark.range(99).join(
                broadcast_if_small(spark.range(size), max_rows=10), "id"
            )
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    yarn_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(yarn_spark)


def test_value_at_risk_avoids_shuffling_per_scenario_rows(december, calendar):
    assert (
        shuffled_rows(
            value_at_risk.compute_historical_var(december, calendar, one_in=4)
        )
        < 2 * december.count()
    )


def test_value_at_risk_is_unchanged_when_portfolios_are_sharded(
    december, calendar, monkeypatch
):
    expected = value_at_risk.compute_historical_var(
        december, calendar, one_in=4
    ).collect()
    monkeypatch.setattr(value_at_risk, "_ROWS_PER_LANE", 50)
    assert len(expected) == 32
    assert_same_rows(
        value_at_risk.compute_historical_var(december, calendar, one_in=4).collect(),
        expected,
    )


def test_latest_load_rows_shuffles_only_reloaded_dates(spark, december, configure):
    configure(LARGE_SCALE_CONF)
    reloaded = create_df(
        spark,
        PRICE.table,
        [price(date(2023, 12, 4), "I1", load_ts=datetime(2024, 1, 3))],
    )
    latest = latest_load_rows(december.union(reloaded))
    assert shuffled_rows(latest) < december.count() / 2
    assert latest.count() == december.count() - 1


@pytest.mark.parametrize("keys", [SECURITY_DAY_KEYS, ["cusip_id"]])
def test_superseded_flag_matches_null_keys_and_ignores_null_load_timestamps(
    spark, keys
):
    df = spark.range(60).selectExpr(
        "id",
        "date '2024-01-02' + int(nullif(id % 3, 0)) as pricing_dt",
        "string(nullif(id % 7, 0)) as cusip_id",
        "timestamp_ntz '2024-01-03' + make_dt_interval(int(nullif(id % 5, 0))) as load_ts",
    )
    is_superseded = F.coalesce(
        F.col("load_ts") < F.max("load_ts").over(Window.partitionBy(*keys)),
        F.lit(False),
    )
    expected = sorted(df.withColumn("superseded", is_superseded).collect())
    assert sorted(with_superseded_flag(df, keys).collect()) == expected
    assert sorted(latest_load_rows(df, keys).collect()) == [
        row[:-1] for row in expected if not row.superseded
    ]


def test_issuer_ranking_parallelism_scales_with_lot_count(december, monkeypatch):
    assert (
        shuffled_rows(portfolios.compute_issuer_concentration(december))
        <= 2 * december.count()
    )
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 12)
    assert (
        portfolios.compute_issuer_concentration(december).rdd.getNumPartitions() >= 31
    )


def test_non_holiday_run_is_priced_without_shuffle(one_day, next_run):
    validation = runs.validate_runs(next_run, *one_day)
    run_prices = runs.get_run_prices(validation.passed, validation.snapshots)
    assert shuffled_rows(run_prices) == 0 and run_prices.count() == 600


def test_runs_with_identical_delivery_rows_share_shuffle(one_day, next_run):
    validation = runs.validate_runs(
        next_run.withColumn("version", F.expr("explode(sequence(1, 5))")), *one_day
    )
    rows = runs.build_delivery_rows(validation.passed, validation.snapshots, one_day[0])
    assert shuffled_rows(rows) < 3 * 600
    assert (
        len({(row.version, row.cusip9) for row in rows.collect()})
        == len(rows.collect())
        == 5 * 600
    )


def test_snapshot_parallelism_scales_with_feed_size(one_day, next_run, monkeypatch):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 50)
    snapshots = runs.build_security_snapshots(next_run, *one_day)
    assert (
        max(Counter(snapshots.select(F.spark_partition_id()).collect()).values()) <= 50
    )


def test_delivery_parallelism_scales_with_feed_size(one_day, next_run, monkeypatch):
    validation = runs.validate_runs(next_run, *one_day)
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 25)
    rows = runs.build_delivery_rows(validation.passed, validation.snapshots, one_day[0])
    assert max(Counter(rows.select(F.spark_partition_id()).collect()).values()) <= 50


@pytest.mark.parametrize("broadcast_files", [0, 1])
def test_feed_read_avoids_shuffle_when_replaced_files_fit_broadcast_limit(
    spark, december, warehouse, configure, monkeypatch, broadcast_files
):
    configure(LARGE_SCALE_CONF)
    if not broadcast_files:
        monkeypatch.setattr("parlane.sinks.feed_table.BROADCAST_FILES", 0)
    table = FeedTable(warehouse, PRICE)
    table.start_from(december.filter("day(pricing_dt) <= 3"))
    correction = drop(
        1,
        "bloomberg/holdings_H.231201.1.txt",
        price_text([price_line(pricing_dt="20231201")]),
    )
    ingest(create_df(spark, "landing_files", [correction]), None, warehouse, [PRICE])
    assert (shuffled_rows(table.read()) == 0) == bool(broadcast_files)
    assert Counter(row.pricing_dt.day for row in table.read().collect()) == {
        1: 1,
        2: 12,
        3: 12,
    }


@pytest.mark.parametrize("by_date", [True, False])
def test_bootstrap_shuffles_history_only_if_not_clustered_by_date(
    spark, tmp_path, warehouse, configure, monkeypatch, by_date
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    days = [None, *(date(2024, 1, day) for day in range(1, 8))]
    rows = [price(day, f"C{i}") for day in days for i in range(4)]
    for part in range(4):
        part_rows = rows[8 * part : 8 * part + 8] if by_date else rows[part::4]
        write_rows(
            tmp_path / f"{PRICE.table}.parquet/{part}.parquet", PRICE.table, part_rows
        )
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, path):
        plans.append(physical_plan(writer._df))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    tables = Tables(spark, str(tmp_path))
    bootstrap_feed_tables(tables, warehouse, [PRICE])
    assert ("Exchange" in plans[-1]) != by_date
    assert len(warehouse.files.glob(f"{PRICE.table}_rows/*/*/*.parquet")) == len(days)
    assert_same_rows(
        FeedTable(warehouse, PRICE).read().collect(), tables.prices.collect()
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_is_clustered_is_false_when_write_task_requires_sort(spark):
    with several_open_files(spark):
        assert [
            is_clustered(spark.range(size, numPartitions=1), "id")
            for size in (0, 32, 33)
        ] == [False, True, False]
    assert not is_clustered(spark.range(32, numPartitions=1), "id")


def test_export_uses_cusip_as_leading_sort_key(one_day, next_run):
    validation = runs.validate_runs(next_run, *one_day)
    delivery_rows = runs.build_delivery_rows(
        validation.passed, validation.snapshots, one_day[0]
    )
    snapshots = runs.build_security_snapshots(
        materialize_control_table(next_run), *one_day
    )
    for df, last_key in ((snapshots, "as_of_ts"), (delivery_rows, "load_ts")):
        assert re.search(
            rf"\[cusip_id#\d+ ASC.*, pricing_dt#\d+ ASC.*, {last_key}#\d+ ASC",
            physical_plan(df),
        )
