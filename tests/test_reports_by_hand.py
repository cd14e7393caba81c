"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import nan

import pytest

from parlane.analytics import portfolios
from parlane.analytics.value_at_risk import compute_historical_var
from parlane.jobs.ingest import compute_file_verdicts
from parlane.layouts import BOND, KEY_RATES, PRICE
from parlane.monitoring import deliveries, feeds, landing
from parlane.monitoring import prices as price_reports
from tests.builders import (
    NOON,
    PRICE_PATH,
    bond,
    drop,
    create_df,
    price,
    price_line,
    price_text,
)
from tests.comparison import assert_same_rows, physical_plan

# Tuesday to Friday, Saturday, and the following Monday and Tuesday.
D2, D3, D4, D5, D6, D8, D9 = (date(2024, 1, day) for day in (2, 3, 4, 5, 6, 8, 9))
HOUR = timedelta(hours=1)


@pytest.fixture
def prices(spark):
    return lambda *rows: create_df(spark, PRICE.table, rows)


@pytest.fixture
def bonds(spark):
    return lambda *rows: create_df(spark, BOND.table, rows)


def assert_result_rows(result, *expected):
    assert_same_rows(result.collect(), expected)


def test_valuation_counts_duplicate_and_unvalued_lots_in_latest_load(prices):
    reloaded = price(D2, "A", 50.0, load_ts=NOON)
    lots = prices(
        price(D2, "A"),
        reloaded,
        reloaded,
        price(D2, "B", nan, portfolio_id="P2"),
        price(None, "C"),
    )
    assert_result_rows(
        portfolios.compute_valuation(lots).drop("pricing_dt", "currency_typ"),
        ("portfolio_type", "P1", "CORP", 2, 0, 1000.0),
        ("portfolio_type", "P2", "CORP", 1, 1, None),
        ("portfolio", "P1", None, 2, 0, 1000.0),
        ("portfolio", "P2", None, 1, 1, None),
        ("type", None, "CORP", 3, 1, 1000.0),
        ("total", None, None, 3, 1, 1000.0),
    )


def test_risk_measures_and_key_rates_weight_long_lots_with_unique_analytics(
    bonds, prices
):
    zero_key_rates = dict.fromkeys(KEY_RATES, 0.0)
    analytics = bonds(
        bond(
            D2,
            "A",
            effective_duration=2.0,
            convexity=nan,
            **zero_key_rates | {"krd_02y": 2.0},
        ),
        bond(
            D2,
            "B",
            effective_duration=6.0,
            **zero_key_rates | {"krd_02y": 1.0, "krd_10y": 5.0},
        ),
        *[bond(D2, "TWICE")] * 2,
    )
    quantities = [("A", 1000.0), ("A", -500.0), ("B", 3000.0), ("TWICE", 1000.0)]
    lots = prices(
        *(price(D2, cusip, holdings_qty=quantity) for cusip, quantity in quantities)
    )
    assert_result_rows(
        portfolios.compute_risk_measures(analytics, lots),
        (D2, "P1", "USD", 5000.0, 4000.0, 5.0, 0.25, 4.0, 80.0),
    )
    exposure = portfolios.compute_key_rate_exposure(analytics, lots).select(
        "tenor", "dv01", "lot_count"
    )
    assert_result_rows(exposure, ("krd_02y", 0.5, 2), ("krd_10y", 1.5, 1))


def test_position_changes_and_returns_span_date_gaps(prices):
    lots = prices(
        *(price(D2, cusip) for cusip in "AB"),
        price(D4, "A", 110.0, holdings_qty=3000.0),
        price(D4, "C"),
        price(D5, "A", 55.0, holdings_qty=3000.004),
    )
    assert_result_rows(
        portfolios.detect_position_changes(lots).drop("portfolio_id"),
        (D4, "A", D2, "increased", 1000.0, 3000.0),
        (D4, "B", D2, "closed", 1000.0, 0.0),
        (D4, "C", D2, "opened", 0.0, 1000.0),
        (D5, "C", D4, "closed", 1000.0, 0.0),
    )
    assert_result_rows(
        portfolios.compute_monthly_returns(lots),
        ("P1", "USD", date(2024, 1, 1), 1.1 * 0.5, 2),
    )


def test_issuer_ranking_breaks_chained_ties_by_name(prices):
    lots = prices(
        *(price(D2, f"I{i:05d}", holdings_qty=1e9 + i / 2) for i in range(600))
    )
    ranked = portfolios.compute_issuer_concentration(lots, top=2).select(
        "issuer_rank", "issuer"
    )
    assert_result_rows(ranked, (1, "I00000"), (2, "I00001"))


def test_value_at_risk_excludes_spikes_and_includes_short_positions(prices, calendar):
    long_lots = [
        price(day, "A", amount)
        for day, amount in zip((D2, D3, D4, D5), (100.0, 98.0, 98.0, 94.08))
    ]
    short_position = {"portfolio_id": "P2", "holdings_qty": -1000.0}
    spiked_lots = [
        price(day, "B", amount, **short_position)
        for day, amount in zip((D2, D3, D4, D5), (100.0, 150.0, 100.0, 101.0))
    ]
    assert_result_rows(
        compute_historical_var(
            prices(*long_lots, *spiked_lots), calendar, one_in=2
        ).drop("currency_typ"),
        (D4, "P1", 2, 980 * 0.02, 980 * 0.02),
        (D5, "P1", 3, 940.8 * 0.02, 940.8 * 0.03),
        (D4, "P2", 2, 0.0, 0.0),
        (D5, "P2", 3, 0.0, 10.1 / 2),
    )


def test_restatements_compare_consecutive_loads(prices):
    loads = [(100.0, "BBG"), (100.0, "BBG"), (nan, "BBG"), (99.0, "BBG-X")]
    rows = (
        price(D2, "A", load[0], inv_source_cd=load[1], load_ts=NOON + n * HOUR)
        for n, load in enumerate(loads)
    )
    assert_result_rows(
        price_reports.find_restatements(prices(*rows)),
        (D2, "A", NOON + 2 * HOUR, NOON + HOUR, 100.0, None, False),
        (D2, "A", NOON + 3 * HOUR, NOON + 2 * HOUR, None, 99.0, True),
    )


def test_attribute_history_starts_new_period_when_name_reverts(prices):
    rows = (
        price(day, "A", security_nm=name)
        for day, name in zip((D2, D3, D4, D5, D8), ("X", "", "X", "Y", "X"))
    )
    history = price_reports.build_attribute_history(prices(*rows)).drop(
        "cusip_id", "security_typ", "currency_typ"
    )
    assert_result_rows(history, (D2, D5, "X", 2), (D5, D8, "Y", 1), (D8, None, "X", 1))


def test_stale_periods_skip_gaps_and_weekends_but_jumps_include_weekends(
    prices, calendar
):
    price_by_date = {D2: 100.0, D3: None, D4: 100.0, D6: 200.0, D8: 100.0, D9: 110.0}
    quotes = prices(*(price(day, "A", amount) for day, amount in price_by_date.items()))
    assert_result_rows(
        price_reports.find_stale_price_periods(quotes, calendar, min_days=3),
        ("A", D2, D8, 3, 100.0),
    )
    jumps = price_reports.detect_price_jumps(quotes).select(
        "pricing_dt", "previous_dt", "change", "reverted"
    )
    assert_result_rows(
        jumps, (D6, D4, 1.0, True), (D8, D6, -0.5, False), (D9, D8, 0.1, None)
    )


def test_forward_fill_reports_price_age_in_trading_days(bonds, prices, calendar):
    analytics = bonds(bond(D2, "A"), bond(D4, "A"), bond(D8, "A"))
    quotes = prices(price(D4, "A"), price(D5, "A", 0.0))
    filled = price_reports.forward_fill_prices(analytics, quotes, calendar)
    assert_result_rows(
        filled,
        (D2, "A", None, None, None),
        (D4, "A", 100.0, D4, 0),
        (D8, "A", 100.0, D4, 2),
    )


def test_feed_reconciliation_finds_gaps_and_par_breaks(bonds, prices, calendar):
    analytics = bonds(
        bond(D2, "A"),
        bond(D2, "B", par_value=1500),
        bond(D3, "B"),
        bond(D9, "A"),
        bond(D9, None),
    )
    lots = prices(
        price(D2, "A"),
        price(D2, "B"),
        price(D2, "B", portfolio_id="P2"),
        price(D9, "B"),
        price(D9, "C"),
    )
    assert_result_rows(
        feeds.find_coverage_gaps(analytics, lots),
        (D9, "A", "price", D2),
        (D9, "B", "bond", D3),
        (D9, "C", "bond", None),
    )
    assert_result_rows(
        feeds.find_par_breaks(analytics, lots), (D2, "B", 1500, 2000.0, -500.0, 2)
    )
    assert_result_rows(feeds.find_portfolio_gaps(lots, calendar), ("P1", D3, D8, 4))


def test_accrual_may_equal_but_not_exceed_annual_coupon(bonds):
    accruals = {"A": "50.00", "B": "-1,050.00", "C": "TBD", "D": ""}
    breaks = feeds.find_accrual_breaks(
        bonds(*(bond(D2, cusip, accrual_amt=text) for cusip, text in accruals.items()))
    )
    assert_result_rows(
        breaks,
        (D2, "B", "-1,050.00", 50.0, "above_annual_coupon"),
        (D2, "C", "TBD", 50.0, "not_a_number"),
    )


def test_blocked_date_reports_violations_and_is_skipped_in_daily_changes(
    bonds, prices, calendar
):
    analytics = bonds(
        bond(D2, "A", par_value=7),
        bond(D3, "B"),
        bond(D3, "B"),
        bond(D4, "B", par_value=9),
    )
    quotes = prices(
        price(D2, "A"), price(D3, "B", 0.0), price(D3, "B", None), price(D4, "B", 50.0)
    )
    violations = deliveries.find_gate_violations(analytics, quotes, calendar).select(
        "pricing_date", "rule", "row_count"
    )
    rules = ("missing_price", "zero_price", "conflicting_prices", "repeated_analytics")
    assert_result_rows(violations, *(("20240103", rule, 4) for rule in rules))
    changes = deliveries.day_over_day_changes(analytics, quotes, calendar)
    assert_result_rows(
        changes,
        (D4, D2, "A", "dropped", Decimal("1.00000000"), 7),
        (D4, D2, "B", "added", Decimal("0.50000000"), 9),
    )
    assert "SortMergeJoin" not in physical_plan(changes)


def test_outdated_deliveries_compare_only_latest_request_with_current_data(
    spark, bonds, prices, calendar
):
    analytics = bonds(
        bond(D2, "A"),
        bond(D2, "B"),
        bond(D2, "B", oas_bps=1, load_ts=NOON),
        bond(D2, "C"),
    )
    quotes = prices(
        price(D2, "A"),
        price(D2, "B"),
        *(price(D2, cusip, 99.0, load_ts=NOON) for cusip in "AC"),
    )
    requests = spark.range(1, 3).selectExpr(
        "id as request_id",
        "date '2024-01-03' as run_dt",
        "timestamp_ntz '2024-01-03 06:00' as requested_ts",
    )
    assert_result_rows(
        deliveries.find_outdated_deliveries(requests, analytics, quotes, calendar),
        (D3, 2, 1, 0, 1, 1),
    )


def test_landing_reports_track_redeliveries_rejections_and_timeliness(spark, calendar):
    history = [
        ("B1", "AAB"),
        ("B1", "AAB"),
        ("B1", "ACD"),
        ("B1", ""),
        ("B2", ""),
        ("B2", "A"),
        ("B3", ""),
    ]
    file_rows = (
        drop(
            file_id,
            PRICE_PATH.replace("B1", book),
            price_text(list(map(price_line, cusips))),
            NOON + file_id * HOUR,
        )
        for file_id, (book, cusips) in enumerate(history)
    )
    files = create_df(spark, "landing_files", file_rows)
    verdicts = compute_file_verdicts(files, calendar)
    changes = landing.diff_redeliveries(files)
    assert_result_rows(
        changes,
        (1, 0, True, 0, 0),
        (2, 1, False, 2, 2),
        (3, 2, False, 0, 3),
        (5, 4, False, 1, 0),
    )
    unresolved = landing.find_unresolved_rejections(verdicts).select(
        "file_id", "verdict", "rejected_drops", "stored_file_id"
    )
    assert_result_rows(unresolved, (3, "empty", 1, 2), (6, "empty", 1, None))
    assert_result_rows(
        landing.compute_timeliness(verdicts),
        ("price", date(2024, 1, 10), 7, 3, 1, NOON, NOON, datetime(2024, 1, 11, 17)),
    )
