"""Tests for the streaming jobs, restarting each between arrivals. Files and notifications are synthetic."""

from __future__ import annotations

import os
import re
import time
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from parlane.jobs.ingest import QUARANTINE_TABLE, get_file_outcomes
from parlane.layouts import BOND, PRICE
from parlane.sinks.feed_table import FeedTable
from parlane.sinks.warehouse import Warehouse
from parlane.sources.drops import LandedFileTable
from parlane.sources.tables import stream_table
from parlane.streaming import ingest, watchers
from tests.builders import (
    BOND_PATH,
    NOON,
    PRICE_PATH,
    bond,
    bond_line,
    bond_text,
    drop,
    create_df,
    notification,
    notification_payload,
    price,
    price_line,
    price_text,
    write_rows,
    write_text,
)
from tests.comparison import physical_plan

DAY = date(2024, 1, 9)
NEXT_DAY = date(2024, 1, 10)
HOUR = timedelta(hours=1)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that adds a Parquet file to a table's directory and returns a stream over that directory."""
    file_counter = count()

    def append_file(table_name, *rows):
        write_rows(
            tmp_path / table_name / f"{next(file_counter)}.parquet", table_name, rows
        )
        return stream_table(spark, table_name, str(tmp_path / table_name))

    return append_file


def run_stream_with_failure_after(monkeypatch, target, func_name, start_query):
    """Run a stream and fail its micro-batch after ``func_name`` returns, before the checkpoint is committed."""
    original_func = getattr(target, func_name)

    def call_then_fail(*args):
        original_func(*args)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(target, func_name, call_then_fail)
        start_query().awaitTermination()


def test_ingest_is_idempotent_on_batch_replay(arrive, calendar, warehouse, monkeypatch):
    files_df = arrive(
        "landing_files",
        drop(2, PRICE_PATH, price_text([price_line("new")] * 2)),
        drop(3, BOND_PATH, ""),
    )
    start_query = partial(ingest.ingest_arriving_files, files_df, calendar, warehouse)
    run_stream_with_failure_after(monkeypatch, ingest, "ingest", start_query)

    files_df = arrive(
        "landing_files",
        drop(9, PRICE_PATH, price_text([price_line("old")]), NOON - HOUR),
    )
    ingest.ingest_arriving_files(files_df, calendar, warehouse).awaitTermination()
    assert [row.cusip_id for row in warehouse.table(PRICE.table).collect()] == [
        "NEW",
        "NEW",
    ]
    assert warehouse.table(QUARANTINE_TABLE).select("file_id", "reason").collect() == [
        (3, "unreadable")
    ]


def test_ingests_only_notified_files_and_reads_each_once(
    spark, arrive, calendar, warehouse, monkeypatch
):
    price_files = [
        drop(row_count, PRICE_PATH, price_text([price_line()] * row_count))
        for row_count in (1, 2)
    ]
    landed_df = create_df(
        spark,
        "landing_files",
        [*price_files, drop(3, BOND_PATH, bond_text([bond_line()]))],
    )
    events = [
        notification(1, notification_payload(PRICE_PATH)),
        notification(2, notification_payload("nothing.csv")),
        notification(3, None),
    ]
    for _ in range(2):
        events_df = arrive("arrival_events", *events, *events)
        ingest.ingest_notified_files(
            events_df, LandedFileTable(landed_df), calendar, warehouse
        ).awaitTermination()
        monkeypatch.setattr(LandedFileTable, "read", None)
    assert ingest.stored_files(warehouse).select(
        "feed", "file_id", "stored_rows"
    ).collect() == [("price", 2, 2)]
    unused_df = warehouse.table(ingest.UNUSED_NOTICES).select("event_id", "status")
    assert sorted(unused_df.collect()) == [(2, "no_file"), (3, "unusable")]


def test_run_is_reprocessed_when_later_files_change_its_inputs(
    arrive, calendar, deliveries
):
    def ingest_file(file_id, path, content):
        files_df = arrive("landing_files", drop(file_id, path, content))
        ingest.ingest_arriving_files(
            files_df, calendar, deliveries.warehouse, deliveries
        ).awaitTermination()
        return ingest.triggered_runs(deliveries).collect()

    def build_prices(*dated_amounts):
        return price_text(
            [
                price_line(pricing_dt=day, price_close_amt=amount)
                for day, amount in dated_amounts
            ]
        )

    run_dt = date(2024, 1, 16)
    earlier_path = "bloomberg/h.240103.1.txt"
    bond_file = bond_text([bond_line()], "01/12/2024")
    assert ingest_file(1, "bondedge/DailyFSAttr20240116.csv", bond_file) == [
        (run_dt, 1, "no_price_data", 0, None)
    ]
    assert ingest_file(
        2, "bloomberg/h.240112.1.txt", build_prices(("20240112", "100"))
    ) == [(run_dt, 1, "exported", 2, 2)]
    file_with_holiday_price = build_prices(("20240103", "100"), ("20240115", "50"))
    assert ingest_file(3, earlier_path, file_with_holiday_price) == [
        (run_dt, 1, "exported", 2, Decimal("1.5"))
    ]
    assert ingest_file(4, earlier_path, build_prices(("20240103", "100"))) == [
        (run_dt, 1, "exported", 2, 2)
    ]
    ingest_file(5, "bloomberg/h.240104.1.txt", build_prices(("20240104", "100")))
    assert deliveries.audit_log().count() == 3


def test_watch_folder_picks_up_corrected_old_and_empty_files(
    calendar, warehouse, tmp_path
):
    def write_landing_file(path, content, mtime):
        write_text(tmp_path / "landing" / path, content)
        os.utime(tmp_path / "landing" / path, (0, mtime))

    def ingest_and_get_cusips():
        ingest.watch_folder(str(tmp_path / "landing"), calendar, warehouse)
        return "".join(
            sorted(row.cusip_id for row in warehouse.table(PRICE.table).collect())
        )

    write_landing_file(
        PRICE_PATH, price_text([price_line("A"), price_line("B")]), 1_700_000_000
    )
    write_landing_file(BOND_PATH, "", 1_700_000_000)
    assert ingest_and_get_cusips() == "AB"
    write_landing_file(PRICE_PATH, price_text([price_line("C")]), 1_700_000_000)
    write_landing_file(
        PRICE_PATH.replace("B1", "B2"), price_text([price_line("Z")]), 1_000_000_000
    )
    assert ingest_and_get_cusips() == "CZ"

    write_landing_file(PRICE_PATH, price_text([price_line("D")]), 1_700_000_001)
    query = ingest.watch_folder(
        str(tmp_path / "landing"), calendar, warehouse, interval="1 hour"
    )
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    outcomes = sorted(row.outcome for row in get_file_outcomes(warehouse).collect())
    assert outcomes == ["rejected", "replaced", "replaced", "stored", "stored"]
    assert (
        ingest_and_get_cusips() == "DZ"
        and warehouse.table(QUARANTINE_TABLE).count() == 1
    )


def test_stream_reads_files_regardless_of_age(arrive, warehouse, tmp_path):
    watchers.track_last_known_prices(
        arrive(PRICE.table, price(DAY, "A")), warehouse
    ).awaitTermination()
    prices_df = arrive(PRICE.table, price(DAY, "B"))
    os.utime(tmp_path / PRICE.table / "1.parquet", (0, 1_000_000_000))
    watchers.track_last_known_prices(prices_df, warehouse).awaitTermination()
    assert warehouse.table(watchers.LAST_KNOWN_PRICES).count() == 2


def test_failure_after_export_does_not_lose_or_duplicate_rows(
    arrive, calendar, deliveries, monkeypatch
):
    landed_files = drop(1, BOND_PATH, bond_text([bond_line()])), drop(
        2, PRICE_PATH, price_text([price_line()])
    )
    files_df = arrive("landing_files", *landed_files)
    start_query = partial(
        ingest.ingest_arriving_files,
        files_df,
        calendar,
        deliveries.warehouse,
        deliveries,
    )
    run_stream_with_failure_after(monkeypatch, ingest, "export_dates", start_query)
    start_query().awaitTermination()
    assert ingest.triggered_runs(deliveries).collect() == [
        (NOON.date(), 1, "exported", 1, Decimal("0.995"))
    ]
    assert deliveries.audit_log().count() == deliveries.archive().count()


def test_compaction_does_not_change_alerts(spark, calendar, warehouse):
    files_df = create_df(
        spark,
        "landing_files",
        [drop(1, PRICE_PATH, price_text([price_line("A", price_close_amt="0")]))],
    )
    ingest.ingest_batch(files_df, calendar, warehouse)
    for _ in range(2):
        watchers.track_price_alerts(
            FeedTable(warehouse, PRICE).stream(), warehouse
        ).awaitTermination()
        assert warehouse.table(watchers.PRICE_ALERTS).drop("load_ts").collect() == [
            (NEXT_DAY, "A", 1, 1, 1)
        ]
        FeedTable(warehouse, PRICE).compact()
    plan = physical_plan(
        watchers.get_affected_alerts(warehouse.table("price_tallies"), 0, [NEXT_DAY])
    )
    assert re.search(r"PartitionFilters: .*pricing_dt#\d+ = 2024-01-10", plan)


def test_late_load_does_not_overwrite_newer_price(arrive, warehouse, monkeypatch):
    monkeypatch.setattr(watchers, "BATCHES_PER_COMPACTION", 2)

    def start_query(*rows):
        return watchers.track_last_known_prices(arrive(PRICE.table, *rows), warehouse)

    start_query(
        price(NEXT_DAY, "A", 1.0),
        price(DAY, "B", 2.0),
        price(DAY, "C", 3.0),
        price(DAY, ""),
    ).awaitTermination()
    late_rows = [
        price(DAY, "A", 4.0, load_ts=datetime(2025, 1, 1)),
        price(NEXT_DAY, "B", 5.0),
        price(NEXT_DAY, "B", 6.0),
    ]
    run_stream_with_failure_after(
        monkeypatch, Warehouse, "append_once", lambda: start_query(*late_rows)
    )
    start_query(
        price(NEXT_DAY, "C", float("nan")), price(NEXT_DAY, "C", 0.0), price(None, "D")
    ).awaitTermination()
    rows = warehouse.table(watchers.LAST_KNOWN_PRICES).drop("load_ts").collect()
    assert sorted(rows) == [("A", NEXT_DAY, 1.0), ("B", NEXT_DAY, 6.0), ("C", DAY, 3.0)]


def test_feed_table_stream_can_start_before_first_load(spark, calendar, warehouse):
    prices_df = FeedTable(warehouse, PRICE).stream()
    query = watchers.track_last_known_prices(prices_df, warehouse, interval="1 second")
    files_df = create_df(
        spark, "landing_files", [drop(1, PRICE_PATH, price_text([price_line("A")]))]
    )
    ingest.ingest_batch(files_df, calendar, warehouse)
    query.processAllAvailable()
    query.stop()
    assert warehouse.table(watchers.LAST_KNOWN_PRICES).drop("load_ts").collect() == [
        ("A", NEXT_DAY, 99.5)
    ]


def test_date_is_ready_once_both_feeds_are_loaded(arrive, warehouse):
    def track_readiness(bond_hours, price_hours):
        bonds_df = arrive(
            BOND.table,
            *(bond(DAY, "A", load_ts=NOON + hours * HOUR) for hours in bond_hours),
        )
        prices_df = arrive(
            PRICE.table,
            *(price(DAY, "A", load_ts=NOON + hours * HOUR) for hours in price_hours),
        )
        watchers.track_feed_readiness(bonds_df, prices_df, warehouse).awaitTermination()
        return (
            warehouse.table(watchers.FEED_READINESS)
            .select("ready_ts", "waited_for", "later_loads")
            .collect()
        )

    assert track_readiness([2, 2], []) == []
    assert track_readiness([3], [1, 3]) == [(NOON + 2 * HOUR, "bond", 2)]
    assert track_readiness([1, 3], [1]) == [(NOON + HOUR, "neither", 3)]


def test_load_spanning_micro_batches_raises_one_alert(arrive, warehouse, monkeypatch):
    def start_query(*rows):
        return watchers.track_price_alerts(arrive(PRICE.table, *rows), warehouse)

    start_query(
        price(DAY, "A"),
        price(DAY, "B"),
        price(NEXT_DAY, "C", 1e7),
        price(None, "D", 0.0),
    ).awaitTermination()
    replayed_rows = [price(DAY, "A", 99.0), price(DAY, "B")]
    run_stream_with_failure_after(
        monkeypatch, Warehouse, "append_once", lambda: start_query(*replayed_rows)
    )
    start_query(
        price(DAY, "A", 0.0), price(DAY, "B", 99.0, load_ts=NOON)
    ).awaitTermination()
    alerts = warehouse.table(watchers.PRICE_ALERTS).drop("load_ts").collect()
    assert sorted(alerts) == [(DAY, "A", 3, 1, 3), (NEXT_DAY, "C", 1, 1, 0)]


def test_duplicate_and_late_notifications_are_counted_once(arrive, warehouse):
    valid = notification(1, notification_payload(BOND_PATH, 10), NOON + HOUR / 2)
    malformed = notification(2, "{", NOON + 99 * HOUR)
    for events in (
        [valid, valid, malformed],
        [valid, notification(3, notification_payload(BOND_PATH, 5))],
    ):
        watchers.count_arrivals(
            arrive("arrival_events", *events), warehouse
        ).awaitTermination()
    counts = warehouse.table(watchers.ARRIVAL_COUNTS).collect()
    assert sorted(counts) == [
        (NOON, "bond", 2, 15),
        (NOON + 99 * HOUR, "unusable", 1, 0),
    ]
