"""Tests for the export jobs and their output files."""

from __future__ import annotations

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parlane.filesystem import FileSystem
from parlane.functions.dates import business_now
from parlane.jobs import export
from parlane.jobs.combined import FINAL_OUTPUT, write_final_output
from parlane.jobs.ingest import CHECK_RESULTS_TABLE, read_feeds_with_history, ingest
from parlane.layouts import ANALYTICS, BOND, PRICE
from parlane.operators.calendar import build_calendar, runs_between
from parlane.operators.delivery import control_totals
from parlane.sinks.deliveries import Deliveries
from parlane.sinks.delivery_files import ARCHIVE, OUTGOING, deliveries_of
from parlane.sources.tables import StoredFeeds
from tests.builders import (
    BOND_PATH,
    HOLIDAYS,
    NOON,
    PRICE_PATH,
    bond,
    bond_line,
    bond_text,
    drop,
    create_df,
    price,
    price_line,
    price_text,
    request,
    write_text,
)

FRIDAY, NEW_YEAR, TUESDAY, WEDNESDAY, THURSDAY = date(2023, 12, 29), *(
    date(2024, 1, day) for day in (1, 2, 3, 4)
)


@pytest.fixture
def feeds_of(spark, calendar):
    def build_feeds(bonds, prices):
        return StoredFeeds(
            create_df(spark, BOND.table, bonds),
            create_df(spark, PRICE.table, prices),
            calendar,
        )

    return build_feeds


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_csv_files(folder):
    """Recursively parse the non-hidden files in a directory with csv.reader and return their rows by file name."""
    return {
        path.name: list(csv.reader(path.open(newline="")))
        for path in folder.glob("**/[!._]*")
        if path.is_file()
    }


def test_export_adds_repriced_rows_for_holiday(feeds_of, deliveries, output):
    holiday_prices = [
        ("A", 101.5),
        ("B", 100.0),
        ("B", 98.0),
        ("B", 97.0),
        ("C", 0.0),
        ("D", None),
        ("ONLY", 5.0),
    ]
    feeds = feeds_of(
        [bond(FRIDAY, cusip) for cusip in "ABCDE"],
        [price(FRIDAY, cusip) for cusip in "ABCDEE"]
        + [price(NEW_YEAR, *pair) for pair in holiday_prices],
    )
    started_at = business_now().replace(microsecond=0)
    export.export_day(TUESDAY, feeds, deliveries)

    outgoing_files = read_csv_files(output / OUTGOING)
    assert outgoing_files == read_csv_files(output / ARCHIVE / "run_dt=2024-01-02")
    ((file_name, (header, *rows)),) = outgoing_files.items()
    assert file_name == "DailyFSAttr_20240102.csv"
    assert header == ["Pricing Date", "CUSIP9", "Prices", *ANALYTICS]
    expected_prices = {
        "A": "1.01500000",
        "B": "0.98000000",
        "C": "0.00000000",
        "D": "1.00000000",
        "E": "1.00000000",
    }
    assert [row[:3] for row in rows] == [
        *(["20231229", cusip, "1.00000000"] for cusip in expected_prices),
        *(["20240101", *pair] for pair in expected_prices.items()),
    ]
    (audit,) = deliveries.audit_log().collect()
    assert audit[3:] == (
        2,
        20231229,
        20240101,
        10,
        10,
        file_name,
        f"file:{output / OUTGOING / file_name}",
    )
    assert (
        started_at <= audit.output_process_ts <= business_now()
        and not audit.output_process_ts.microsecond
    )
    assert deliveries.warehouse.table(ARCHIVE).count() == 10


def test_all_holidays_option_exports_every_day_of_market_closure(feeds_of, warehouse):
    trading_day, holiday_1, holiday_2 = (date(2023, 11, day) for day in (22, 23, 24))
    feeds = feeds_of(
        [bond(trading_day, "A")],
        [
            price(trading_day, "A"),
            price(holiday_1, "A", 200.0),
            price(holiday_2, "A", 300.0),
        ],
    )
    deliveries = Deliveries(warehouse, all_holidays=True)
    assert (
        export.export_day(date(2023, 11, 27), feeds, deliveries).first().row_count == 3
    )
    outgoing_rows = deliveries.outgoing().select("pricing_date", "prices").collect()
    assert sorted(outgoing_rows) == [("20231122", 1), ("20231123", 2), ("20231124", 3)]


def test_runs_failing_validation_write_no_delivery_and_do_not_block_others(
    feeds_of, deliveries, output
):
    days = [date(2024, 1, day) for day in (2, 3, 4, 5, 8, 9, 10, 11)]
    (
        zero_price,
        nan_price,
        duplicate_prices,
        duplicate_bonds,
        no_bonds,
        no_prices,
        no_match,
        corrected,
    ) = days
    feeds = feeds_of(
        [bond(day, "A") for day in (*days, duplicate_bonds) if day != no_bonds]
        + [bond(corrected, None)] * 2,
        [
            price(zero_price, "A", 4e-7),
            price(nan_price, "A", float("nan")),
            price(duplicate_prices, "A"),
            price(duplicate_prices, "A", 99.0),
            price(duplicate_bonds, "A"),
            price(no_bonds, "A"),
            price(no_match, "B"),
            price(corrected, "A", 0.0),
            price(corrected, "A", -1.0, load_ts=datetime(2024, 2, 1)),
        ],
    )
    runs_df = export.backfill(date(2024, 1, 3), date(2024, 1, 12), feeds, deliveries)
    expected = (
        ["bad_price"] * 2
        + ["duplicate_key"] * 2
        + ["no_bond_data", "no_price_data", "empty", "exported"]
    )
    for df in (runs_df, deliveries.warehouse.table(export.RUN_LOG)):
        assert [row.verdict for row in df.orderBy("run_dt").collect()] == expected
    assert (
        sorted(
            alert.rule
            for alert in deliveries.warehouse.table(CHECK_RESULTS_TABLE).collect()
        )
        == expected[:4]
    )
    assert (
        list(read_csv_files(output / OUTGOING))
        == list(read_csv_files(output / ARCHIVE))
        == ["DailyFSAttr_20240112.csv"]
    )
    assert deliveries.audit_log().count() == 1


def test_delivery_is_single_file_matching_audit_row_count(
    feeds_of, deliveries, output, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "20"})
    for row_count in (50, 5):
        cusips = [f"C{i}" for i in range(row_count)]
        feeds = feeds_of(
            [bond(TUESDAY, cusip) for cusip in cusips],
            [price(TUESDAY, cusip) for cusip in cusips],
        )
        export.export_day(WEDNESDAY, feeds, deliveries)
        audit = deliveries.audit_log().orderBy(F.desc("version")).first()
        ((file_name, (_, *rows)),) = read_csv_files(output / OUTGOING).items()
        assert (file_name, len(rows)) == (audit.output_file_name, audit.row_count)
        assert [row[1] for row in rows] == sorted(cusips)
    assert deliveries.archive().count() == 55


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Deliveries, "write"), (FileSystem, "put"), (Deliveries, "record_audit")],
)
def test_resuming_interrupted_backfill_corrects_previously_delivered_files(
    feeds_of, deliveries, output, monkeypatch, owner, step
):
    def run_backfill(close_price, resume=False):
        days = (TUESDAY, WEDNESDAY)
        feeds = feeds_of(
            [bond(day, "A") for day in days],
            [price(day, "A", close_price) for day in days],
        )
        export.backfill(WEDNESDAY, THURSDAY, feeds, deliveries, resume)

    def get_outgoing_inodes():
        return {path: path.stat().st_ino for path in (output / OUTGOING).glob("*.csv")}

    run_backfill(100.0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, stop)
        run_backfill(50.0)
    inodes_before_resume = get_outgoing_inodes()
    run_backfill(50.0, resume=True)
    assert (get_outgoing_inodes() == inodes_before_resume) == (step == "record_audit")
    expected = [(day, 1, Decimal("0.5"), 2, 1) for day in (WEDNESDAY, THURSDAY)]
    assert sorted(deliveries.reconciliation().collect()) == expected
    versioned_dfs = (
        deliveries.archive(),
        deliveries.audit_log(),
        deliveries.warehouse.table(export.RUN_LOG),
    )
    archived, audited, logged = map(deliveries_of, versioned_dfs)
    assert archived == audited == logged


def test_version_order_is_preserved_across_dst_fall_back(
    feeds_of, deliveries, monkeypatch
):
    for now, close_price in (
        (datetime(2024, 11, 3, 1, 50), 100.0),
        (datetime(2024, 11, 3, 1, 10, fold=1), 50.0),
    ):
        monkeypatch.setattr(export, "business_now", now.replace)
        export.export_day(
            WEDNESDAY,
            feeds_of([bond(TUESDAY, "A")], [price(TUESDAY, "A", close_price)]),
            deliveries,
        )
    assert deliveries.outgoing().first().prices == Decimal("0.5")


def test_daily_export_does_not_list_or_read_older_deliveries(
    feeds_of, deliveries, output
):
    # Corrupt an older archive file so that any attempt to read it fails.
    write_text(
        output / ARCHIVE / "run_dt=2023-12-01/version=1/DailyFSAttr_20231201.csv.gz",
        "not compressed",
    )
    runs_df = export.export_day(
        WEDNESDAY, feeds_of([bond(TUESDAY, "A")], [price(TUESDAY, "A")]), deliveries
    )
    assert deliveries.archived(deliveries_of(runs_df)).count() == 1
    assert (
        deliveries.warehouse.spark.sql(
            f"SHOW PARTITIONS {deliveries.warehouse.name(ARCHIVE)}"
        ).count()
        == 1
    )


def test_later_redelivery_does_not_affect_earlier_request(spark, calendar, deliveries):
    def ingest_files(*landing_files):
        ingest(
            create_df(spark, "landing_files", landing_files),
            calendar,
            deliveries.warehouse,
        )

    ingest_files(
        drop(1, BOND_PATH, bond_text([bond_line()])),
        drop(2, PRICE_PATH, price_text([price_line()])),
    )
    ingest_files(
        drop(
            3,
            PRICE_PATH,
            price_text([price_line(price_close_amt="50")]),
            NOON + timedelta(days=1),
        )
    )
    requests = [
        request(day_offset, NOON + timedelta(day_offset), current_date=NOON.date())
        for day_offset in (0, 2)
    ]
    feeds = read_feeds_with_history(deliveries.warehouse, calendar)
    runs_df = export.process_export_requests(
        create_df(spark, "export_requests", requests), feeds, deliveries
    )
    archived_df = (
        deliveries.archive()
        .join(runs_df, ["run_dt", "version"])
        .select("request_id", "prices")
    )
    assert sorted(archived_df.collect()) == [(0, Decimal("0.995")), (2, Decimal("0.5"))]


def test_requests_use_point_in_time_data_and_are_processed_once(
    spark, feeds_of, deliveries, output
):
    morning = datetime(2024, 1, 3, 6)
    corrected_at = datetime(2024, 1, 3, 9)
    feeds = feeds_of(
        [bond(TUESDAY, "A")],
        [price(TUESDAY, "A"), price(TUESDAY, "A", 50.0, load_ts=corrected_at)],
    )
    latest = request(1, corrected_at, current_date=WEDNESDAY)
    invalid = request(2, morning, current_date="soon")
    superseded = request(3, morning, current_date=WEDNESDAY)
    too_early = request(4, morning - timedelta(days=1), current_date=WEDNESDAY)

    for requests in (
        [latest, latest, invalid],
        [latest, invalid, superseded, too_early],
    ):
        runs_df = export.process_export_requests(
            create_df(spark, "export_requests", requests), feeds, deliveries
        )
    assert dict(runs_df.select("request_id", "verdict").collect()) == {
        1: "exported",
        3: "exported",
        4: "no_bond_data",
    }
    assert runs_df.count() == 3
    archived_df = (
        deliveries.archive()
        .join(runs_df, ["run_dt", "version"])
        .select("request_id", "prices")
    )
    assert sorted(archived_df.collect()) == [(1, Decimal("0.5")), (3, Decimal(1))]
    assert (
        read_csv_files(output / OUTGOING)["DailyFSAttr_20240103.csv"][1][2]
        == "0.50000000"
    )
    assert deliveries.audit_log().count() == 2
    assert [
        row.request_id
        for row in deliveries.warehouse.table(export.UNSERVED_REQUESTS).collect()
    ] == [2]


def test_final_output_overwrites_only_its_run_date(feeds_of, warehouse):
    def write_and_collect(run_dt, bonds, prices):
        write_final_output(run_dt, feeds_of(bonds, prices), warehouse, NOON)
        return sorted(
            warehouse.table(FINAL_OUTPUT)
            .select("processing_date", "cusip9", "load_ts")
            .collect()
        )

    write_and_collect(WEDNESDAY, [bond(TUESDAY, "A")], [price(TUESDAY, "A", 0.0)])
    write_and_collect(THURSDAY, [bond(WEDNESDAY, "B")], [price(WEDNESDAY, "B")])
    expected = [("2024-01-03", "A", NOON), ("2024-01-04", "C", NOON)]
    assert (
        write_and_collect(THURSDAY, [bond(WEDNESDAY, "C")], [price(WEDNESDAY, "C")])
        == expected
    )
    assert (
        write_and_collect(THURSDAY, [bond(WEDNESDAY, "D")], [price(TUESDAY, "D")])
        == expected
    )
    assert (
        write_and_collect(date(2030, 1, 1), [bond(WEDNESDAY, "D")], [price(None, "D")])
        == expected
    )


def test_control_totals_count_null_cusip_as_distinct_value(spark):
    rows = [
        (1, "20240102", None),
        (1, "20240102", None),
        (1, "20240102", "A"),
        (1, "20231229", "A"),
    ]
    totals_df = control_totals(
        spark.createDataFrame(rows, "run int, pricing_date string, cusip9 string"),
        ["run"],
    )
    assert totals_df.collect() == [(1, 2, 20231229, 20240102, 4, 3)]


def test_business_day_range_includes_holidays_and_endpoints(spark):
    runs_df = runs_between(spark, NEW_YEAR, date(2024, 1, 10))
    assert [row.run_dt.day for row in runs_df.collect()] == [1, 2, 3, 4, 5, 8, 9, 10]
    assert runs_between(spark, TUESDAY, NEW_YEAR).isEmpty()


def test_builds_calendar_from_market_closures(spark, calendar):
    closure_rows = [
        {"closure_dt": day, "asset_class_desc": "fixed income"} for day in HOLIDAYS
    ]
    closures_df = create_df(spark, "market_closures", closure_rows)
    result_df = build_calendar(
        closures_df, ["fixed income"], date(2023, 11, 19), date(2024, 1, 21)
    )
    renumbered_df = result_df.withColumn(
        "trading_day_num", F.col("trading_day_num") + 100
    )
    assert sorted(renumbered_df.collect()) == sorted(
        calendar.filter("asset_class_desc = 'fixed income'").collect()
    )
