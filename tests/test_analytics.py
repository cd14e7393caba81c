"""Tests for analytics with no SQL equivalent, checked by brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlane.analytics import anomalies, curve, models, outliers
from parlane.analytics.regression import fit_per_group
from parlane.analytics.yields import with_yield
from parlane.layouts import BOND, KEY_RATES, PRICE
from parlane.monitoring import sketches
from parlane.plans import analytics, feed_health
from parlane.plans.analytics_sql import DAY_ANALYTICS
from parlane.plans.feed_health_sql import DAY_PRICES, finite
from parlane.plans.loads_sql import BOTH_FEEDS
from parlane.plans.views_sql import (
    CURRENT_BOND_ANALYTICS,
    CURRENT_PRICE_ROWS,
    TRADING_DAYS,
)
from parlane.sources.tables import Tables
from tests.builders import bond, calendar_rows, create_df, price
from tests.comparison import assert_same_rows, sql_rows

DAY = date(2024, 1, 9)
NEXT_DAY = date(2024, 1, 10)
KEY_RATE_COLUMNS_SQL = ", ".join(KEY_RATES)
HAS_FINITE_KEY_RATES = f"isfinite({' + '.join(KEY_RATES)})"
PRICE_PAIRS = f"""
SELECT days.*, today.cusip_id, earlier.price AS previous_price, today.price
FROM ({DAY_PRICES}) today JOIN ({TRADING_DAYS}) days USING (pricing_dt)
JOIN ({DAY_PRICES}) earlier ON earlier.pricing_dt = previous_dt AND earlier.cusip_id = today.cusip_id
"""


def group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def test_implied_yields_discount_cash_flows_to_price(spark, data_dir):
    def present_value(coupon, periods, yield_pct):
        value = 100.0
        for _ in range(periods):
            value = (value + coupon / 2) / (1 + yield_pct / 200)
        return value

    inputs_sql = rf"""
        SELECT pricing_dt, cusip_id, price, 2 * (maturity - year(pricing_dt)) AS periods, coupon
        FROM ({DAY_PRICES})
        JOIN (SELECT pricing_dt, cusip_id,
                     max(try_cast(regexp_extract(security_nm, ' (\d\d\d\d)\z', 1) AS INT)) AS maturity
              FROM ({CURRENT_PRICE_ROWS}) GROUP BY ALL) USING (pricing_dt, cusip_id)
        JOIN (SELECT pricing_dt, cusip_id, max({finite("coupon_pct")}) AS coupon
              FROM ({CURRENT_BOND_ANALYTICS}) GROUP BY ALL) USING (pricing_dt, cusip_id)
        WHERE periods > 0 AND coupon >= 0
    """
    coupons = {row[:4]: row[4] for row in sql_rows(data_dir, inputs_sql)}
    yield_rows = analytics.implied_yields(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in yield_rows), coupons)
    for row in yield_rows:
        low, high = (
            (-50, 100)
            if row.yield_pct is None
            else (row.yield_pct - 1e-10, row.yield_pct + 1e-10)
        )
        coupon = coupons[row[:4]]
        is_bracketed = (
            present_value(coupon, row.periods, high)
            <= row.price
            <= present_value(coupon, row.periods, low)
        )
        assert is_bracketed == (row.yield_pct is not None), row


def test_yield_column_matches_known_values_and_supports_filtering(spark):
    at_par = (100.0, 5.0, 60)
    zero_yield = (110.0, 2.0, 10)
    out_of_range = (1.0, 5.0, 2)
    terms_df = spark.createDataFrame(
        [at_par, zero_yield, out_of_range], "price double, coupon double, periods int"
    )
    assert_same_rows(
        with_yield(terms_df).filter("yield_pct is not null").collect(),
        [(*at_par, 5.0), (*zero_yield, 0.0)],
    )


def test_curve_moves_match_least_squares_fit(spark, data_dir):
    observations_sql = f"""
        SELECT pairs.pricing_dt, price / previous_price - 1 AS change, {KEY_RATE_COLUMNS_SQL}
        FROM ({PRICE_PAIRS}) pairs
        JOIN ({DAY_ANALYTICS}) b ON b.pricing_dt = previous_dt AND b.cusip_id = pairs.cusip_id
        WHERE abs(change) <= 0.05 AND {HAS_FINITE_KEY_RATES}
    """
    expected = []
    for day, rows in group_rows(sql_rows(data_dir, observations_sql)).items():
        if len(rows) >= 10:
            matrix = np.array(rows)
            coefficients, *_ = np.linalg.lstsq(
                -np.add.reduceat(matrix[:, 1:], [0, 6, 13], axis=1), matrix[:, 0] * 1e4
            )
            expected.append((day, len(rows), *coefficients.tolist()))
    assert expected
    assert_same_rows(analytics.implied_curve_moves(spark, data_dir).collect(), expected)


def test_rank_deficient_fit_returns_null_coefficients(spark):
    rows = [("collinear", x / 7, x * 0.3, 1.0) for x in range(9)] + [
        ("zero", 0.0, float(x), 1.0) for x in range(9)
    ]
    rows += [("unique", 1.0, 0.0, 2.0), ("unique", 1.0, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "name string, x double, y double, target double")
    fits = fit_per_group(df, ["name"], "target", {"a": "x", "b": "y"}).collect()
    assert_same_rows(
        fits,
        [
            ("collinear", 9, None, None),
            ("zero", 9, None, None),
            ("unique", 2, 2.0, 3.0),
        ],
    )


def reference_sigma_clip(spreads):
    for day, remaining in group_rows(spreads).items():
        for iteration in range(1, len(remaining) + 1):
            mean = Fraction(sum(value for _, value in remaining), len(remaining))
            variance = sum((value - mean) ** 2 for _, value in remaining) / len(
                remaining
            )
            clipped = [
                pair for pair in remaining if (pair[1] - mean) ** 2 > 9 * variance
            ]
            if not clipped:
                break
            yield from (
                (day, cusip, value, iteration, (value - mean) / math.sqrt(variance))
                for cusip, value in clipped
            )
            remaining = [pair for pair in remaining if pair not in clipped]


def test_sigma_clipping_matches_exact_reference(spark, data_dir):
    spreads_sql = f"SELECT pricing_dt, cusip_id, oas_bps FROM ({DAY_ANALYTICS}) WHERE cusip_id IS NOT NULL AND oas_bps <> 0"
    outlier_rows = analytics.spread_outlier_clipping(spark, data_dir).collect()
    assert_same_rows(
        outlier_rows, reference_sigma_clip(sql_rows(data_dir, spreads_sql))
    )


def test_sigma_clipping_has_no_iteration_limit_and_keeps_boundary_values(spark):
    spreads_by_day = {
        DAY: [5] * 30 + [20**power for power in range(1, 15)],
        NEXT_DAY: [7] * 20,
        **{date(2024, 2, step): [3] * 9 + [3 + step] for step in range(1, 20)},
    }
    spreads = [
        (day, f"C{i}", value)
        for day, values in spreads_by_day.items()
        for i, value in enumerate(values)
    ]
    bonds_df = create_df(
        spark,
        BOND.table,
        [bond(day, cusip, oas_bps=value) for day, cusip, value in spreads],
    )
    outlier_rows = outliers.find_spread_outliers(bonds_df).collect()
    assert_same_rows(outlier_rows, reference_sigma_clip(spreads))
    assert sorted(row.round_no for row in outlier_rows) == list(range(1, 15))


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT feed, period, count(*), count(DISTINCT [cusip_id]), count(DISTINCT (cusip_id, pricing_dt))
        FROM (SELECT *, unnest([strftime(pricing_dt, '%Y-%m'), 'all']) AS period FROM ({BOTH_FEEDS}))
        WHERE pricing_dt IS NOT NULL GROUP BY ALL
    """
    estimates = sorted(feed_health.approx_audit_counts(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(sql_rows(data_dir, exact_counts_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    unpivot_sql = f"""
        SELECT (pricing_dt, measure), value
        FROM (UNPIVOT ({CURRENT_BOND_ANALYTICS}) ON {", ".join(sketches.SPREAD_MEASURES)} INTO NAME measure VALUE value)
        WHERE cusip_id IS NOT NULL AND isfinite(value) ORDER BY value
    """
    groups = group_rows(sql_rows(data_dir, unpivot_sql))
    summaries = feed_health.approx_spread_quantiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in summaries),
        ((*key, len(values)) for key, values in groups.items()),
    )
    for row in summaries:
        values, tolerance = groups[row[:2]], 0.005 * row.value_count + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(values, [row[name]]) + 1
            max_rank = bisect_right(values, [row[name]])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.value_count
                <= max_rank + tolerance
            )


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {row.cusip_id for row in estimates} >= {
        cusip for cusip, count in exact_counts.items() if count >= 0.005 * total
    }
    for row in estimates:
        assert row.total_rows == total and exact_counts[row.cusip_id] >= 0.0025 * total
        assert abs(row.approx_rows - exact_counts[row.cusip_id]) <= 0.001 * total + 1


def test_most_held_securities_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        sql_rows(
            data_dir, "SELECT cusip_id, count(*) FROM security_prices GROUP BY ALL"
        )
    )
    assert_heavy_hitters(
        feed_health.approx_most_held_securities(spark, data_dir).collect(), exact_counts
    )


def test_most_held_securities_are_detected_in_long_tailed_data(spark):
    cusip_expr = "case when id % 3 = 0 then '' when id < 3000 then 'EARLY' when id % 150 = 1 then 'EVEN' else string(id) end"
    prices_df = spark.range(400_000, numPartitions=5).selectExpr(
        f"{cusip_expr} as cusip_id"
    )
    assert_heavy_hitters(
        sketches.estimate_most_held_securities(prices_df).collect(),
        Counter(prices_df.toArrow()["cusip_id"].to_pylist()),
    )
    assert sketches.estimate_most_held_securities(
        prices_df.filter("cusip_id = 'none'")
    ).isEmpty()


def test_peer_group_clusters_are_compact_and_converged(spark, sample_dir):
    latest_profiles_sql = f"""
        SELECT cusip_id, pricing_dt, {KEY_RATE_COLUMNS_SQL} FROM ({DAY_ANALYTICS}) WHERE cusip_id IS NOT NULL AND {HAS_FINITE_KEY_RATES}
        QUALIFY pricing_dt = max(pricing_dt) OVER (PARTITION BY cusip_id)
    """
    expected = sorted(sql_rows(sample_dir, latest_profiles_sql))
    rows = sorted(analytics.risk_profile_clusters(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    profiles = np.array([row[2:] for row in expected])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == set(range(8))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


def test_peer_group_clustering_handles_few_identical_or_invalid_profiles(spark):
    invalid_rows = [
        bond(NEXT_DAY, "A", krd_01m=math.nan),
        bond(DAY, None),
        bond(DAY, "TWICE"),
        bond(DAY, "TWICE"),
    ]
    assert models.cluster_peer_groups(
        create_df(spark, BOND.table, invalid_rows)
    ).isEmpty()
    bonds_df = create_df(
        spark,
        BOND.table,
        [*invalid_rows, bond(DAY, "A"), bond(DAY, "B"), bond(DAY, "C", krd_50y=9.0)],
    )
    a, b, c = sorted(models.cluster_peer_groups(bonds_df).collect())
    assert a.cluster_id == b.cluster_id != c.cluster_id
    assert {(row.pricing_dt, row.distance) for row in (a, b, c)} == {(DAY, 0.0)}


def test_security_type_model_beats_majority_class_baseline(spark, large_sample_dir):
    rows_by_split = group_rows(
        analytics.security_type_model(spark, large_sample_dir)
        .drop("cusip_id")
        .collect()
    )
    ((majority_class, _),) = Counter(
        actual for actual, _ in rows_by_split["train"]
    ).most_common(1)
    accuracy = np.mean(
        [actual == predicted for actual, predicted in rows_by_split["test"]]
    )
    assert accuracy >= max(
        0.85,
        np.mean([actual == majority_class for actual, _ in rows_by_split["test"]])
        + 0.2,
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir):
    def predict(labelled_df):
        predictions_df = models.predict_security_types(
            bonds_df, labelled_df, models.held_out()
        )
        return dict(predictions_df.select("cusip_id", "predicted_typ").collect())

    bonds_df, prices_df, _ = Tables(spark, sample_dir).feeds
    relabelled_df = prices_df.withColumn(
        "security_typ",
        F.when(models.held_out(), "OTHER").otherwise(F.col("security_typ")),
    )
    assert predict(relabelled_df.repartition(3)) == predict(prices_df)


def test_predicted_security_types_come_only_from_training_labels(spark):
    def predict(*labels):
        prices_df = create_df(
            spark,
            PRICE.table,
            [price(DAY, cusip, security_typ=label) for cusip, label in labels],
        )
        return sorted(
            models.predict_security_types(
                bonds_df, prices_df, models.held_out()
            ).collect()
        )

    invalid_features = dict.fromkeys(
        ("effective_duration", "convexity"), math.inf
    ) | dict.fromkeys(KEY_RATES)
    bonds_df = create_df(
        spark,
        BOND.table,
        [
            bond(DAY, "A0"),
            bond(DAY, "B5", **invalid_features),
            bond(DAY, "C5"),
            bond(DAY, None),
        ],
    )
    assert predict(("A0", "MUNI"), ("B5", "GOVT"), ("B5", "CORP"), ("C5", "")) == [
        ("A0", "test", "MUNI", "CORP"),
        ("B5", "train", "CORP", "CORP"),
        ("C5", "unlabelled", None, "CORP"),
    ]
    assert {row.predicted_typ for row in predict(("A0", "MUNI"))} == {None}
    assert {
        row.predicted_typ
        for row in predict(("A0", "MUNI"), ("B5", "GOVT"), ("C5", "CORP"))
    } <= {"GOVT", "CORP"}


def test_price_model_predicts_positive_price_for_every_held_out_row(spark, data_dir):
    held_out_sql = f"""
        SELECT pricing_dt, cusip_id, previous_price, price FROM ({PRICE_PAIRS}) pairs
        WHERE right(cusip_id, 1) IN ('0', '1')
          AND EXISTS (FROM bond_analytics b WHERE b.pricing_dt = previous_dt AND b.cusip_id = pairs.cusip_id)
    """
    rows = analytics.missing_price_model(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in rows), sql_rows(data_dir, held_out_sql))
    assert all(0 < row.predicted_price < math.inf for row in rows)


def test_price_model_beats_previous_price_baseline_without_leakage(spark, sample_dir):
    bonds_df, prices_df, calendar_df = Tables(spark, sample_dir).feeds
    rows = analytics.missing_price_model(spark, sample_dir).collect()
    model_error = median(abs(row.predicted_price - row.actual_price) for row in rows)
    assert model_error <= 0.75 * median(
        abs(row.previous_price - row.actual_price) for row in rows
    )

    last_day = max(row.pricing_dt for row in rows)
    is_known = ~(models.held_out() & (F.col("pricing_dt") >= last_day))
    estimates_df = curve.estimate_prices(
        bonds_df.filter(is_known),
        prices_df.filter(is_known),
        calendar_df,
        models.held_out(),
    )
    estimates = dict(
        estimates_df.filter(F.col("pricing_dt") == last_day)
        .select("cusip_id", "predicted_price")
        .collect()
    )
    assert all(
        estimates[row.cusip_id] == pytest.approx(row.predicted_price)
        for row in rows
        if row.pricing_dt == last_day
    )


def test_attribution_recovers_known_effects(spark, calendar):
    rng = Random(4)
    bonds = []
    prices = []
    expected = {}
    for i in range(12):
        cusip, spread_change = f"C{i}", rng.randint(-5, 5)
        short_krd, mid_krd, long_krd = (rng.uniform(0, 4) for _ in range(3))
        key_rates = dict.fromkeys(KEY_RATES, 0.0) | {
            "krd_02y": short_krd,
            "krd_07y": mid_krd,
            "krd_30y": long_krd,
        }
        curve_bps = -(2 * short_krd - 3 * mid_krd + 5 * long_krd)
        spread_bps = -4.0 * spread_change
        bonds += [
            bond(DAY, cusip, coupon_pct=3.65, **key_rates),
            bond(NEXT_DAY, cusip, oas_bps=80 + spread_change),
        ]
        prices += [
            price(DAY, cusip, portfolio_id=cusip),
            price(NEXT_DAY, cusip, 100 + (curve_bps + spread_bps) / 100),
        ]
        expected[cusip] = (
            1000.0,
            1 + curve_bps + spread_bps,
            1.0,
            curve_bps,
            spread_bps,
            0.0,
            0,
        )
    prices += [
        price(DAY, "SHARE", portfolio_id="MIXED"),
        price(NEXT_DAY, "SHARE", 102.0),
    ]
    prices += [price(DAY, "C0", portfolio_id="MIXED")]
    prices += [
        price(DAY, "C1", portfolio_id="MIXED", holdings_qty=quantity)
        for quantity in (-5.0, math.nan, None)
    ]
    prices += [
        price(DAY, "SLIP", portfolio_id="MIXED"),
        price(NEXT_DAY, "SLIP", 1000.0),
    ]
    expected["MIXED"] = (
        2000.0,
        *((np.array(expected["C0"][1:-1]) + [200, 0, 0, 0, 200]) / 2).tolist(),
        1,
    )

    result_df = curve.compute_return_attribution(
        create_df(spark, BOND.table, bonds),
        create_df(spark, PRICE.table, prices),
        calendar,
    )
    assert_same_rows(
        result_df.collect(),
        (
            (NEXT_DAY, portfolio, "USD", DAY, *values)
            for portfolio, values in expected.items()
        ),
    )


def test_attribution_effects_sum_to_total_return(spark, data_dir):
    rows = analytics.portfolio_return_attribution(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) > 0
    for row in rows:
        effects = [row.carry_bps, row.curve_bps, row.spread_bps, row.residual_bps]
        if row.opening_value is None:
            assert row.suspect_positions > 0 and effects == [None] * 4
        else:
            assert sum(effects) == pytest.approx(row.total_bps, abs=1e-6)


def test_anomaly_scores_flag_injected_errors_but_not_market_moves_or_volatile_bonds(
    spark, calendar
):
    trading_day_fields = {
        "asset_class_desc": "fixed income",
        "trading_date_typ": "trading",
    }.items()
    days = [
        row["calendar_dt"]
        for row in calendar_rows()
        if trading_day_fields <= row.items()
    ][:12]
    injected_errors = {"WIDE": {"oas_bps": 800}, "LONG": {"effective_duration": 45.0}}
    rng, bonds, prices = Random(5), [], []
    for day_index, day in enumerate(days):
        market_level = 90.0 if day >= days[-2] else 100.0
        for cusip in ("SLIP", "WIDE", "LONG", "JUMPY", *(f"C{i}" for i in range(10))):
            error_key = cusip if day == days[-2] else None
            close_price = market_level * (
                1
                + rng.gauss(0, 0.0005)
                + (0.03 * (day_index % 2) if cusip == "JUMPY" else 0)
            )
            prices.append(
                price(day, cusip, close_price * (1.03 if error_key == "SLIP" else 1))
            )
            bonds.append(bond(day, cusip) | injected_errors.get(error_key, {}))
    scores_df = anomalies.compute_anomaly_scores(
        create_df(spark, BOND.table, bonds),
        create_df(spark, PRICE.table, prices),
        calendar,
    )
    flagged = scores_df.filter(
        F.col("is_anomaly") & (F.col("pricing_dt") > days[5])
    ).collect()
    assert {row.cusip_id: row.measure for row in flagged} == {
        "SLIP": "price",
        "WIDE": "spread",
        "LONG": "duration",
    }
    assert {row.pricing_dt for row in flagged} == {days[-2]}


def test_duration_anomalies_overlap_key_rate_sum_mismatches(spark, sample_dir):
    def collect_keys(df):
        return set(df.select("pricing_dt", "cusip_id").collect())

    anomaly_keys = collect_keys(
        analytics.feed_anomaly_scores(spark, sample_dir).filter("duration_score > 6")
    )
    mismatch_keys = collect_keys(
        feed_health.key_rate_sum_breaks(spark, sample_dir).filter(
            "finding = 'mismatch'"
        )
    )
    assert len(anomaly_keys & mismatch_keys) >= max(
        0.9 * len(mismatch_keys), 0.75 * len(anomaly_keys)
    )


def test_anomaly_scores_are_finite_and_unique_per_security_and_day(spark, data_dir):
    rows = analytics.feed_anomaly_scores(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) > 0
    assert all(0 <= row.score < math.inf for row in rows)
