"""Yields to maturity implied by the bond and price feeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlane.functions.amounts import finite_or_null
from parlane.layouts import SECURITY_DAY_KEYS
from parlane.operators.latest import (
    get_daily_prices,
    drop_null_cusips,
    aggregate_latest_load,
)
from parlane.operators.skew import hint_shuffle_join

PLAUSIBLE_YIELDS_PCT = (-50, 100)

_NEWTON_STEPS = 12
_FINITE_DIFFERENCE_STEP = 1e-8
_CONVERGENCE_TOLERANCE = 1e-9


def compute_implied_yields(bonds: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each bond's daily yield from its price, its coupon and the maturity year at the end of its name."""
    maturity_year = F.regexp_substr(
        F.right("security_nm", F.lit(5)), F.lit(" [0-9]{4}")
    ).cast("int")
    coupons = aggregate_latest_load(
        drop_null_cusips(bonds),
        SECURITY_DAY_KEYS,
        F.max(finite_or_null("coupon_pct")).alias("coupon"),
    )
    bond_terms = (
        get_daily_prices(prices, F.max(maturity_year).alias("maturity_year"))
        .withColumn("periods", 2 * (F.col("maturity_year") - F.year("pricing_dt")))
        .filter("periods > 0")
        .join(hint_shuffle_join(coupons.filter("coupon >= 0")), list(SECURITY_DAY_KEYS))
    )
    return with_yield(bond_terms).select(
        *SECURITY_DAY_KEYS, "price", "periods", "yield_pct"
    )


def with_yield(bond_terms: DataFrame) -> DataFrame:
    """Add ``yield_pct``, the yield to maturity given ``price``, annual ``coupon`` and semiannual ``periods``.

    Assumes a par value of 100 and semiannual compounding. Yields outside the plausible range are null.
    Log present value is convex in the log growth per period, so Newton's method converges from any initial
    guess: in five iterations for typical bonds, and in twelve for maturities of thousands of years.
    """
    present_values = {
        name: F.expr(
            f"if(abs(step) > {_CONVERGENCE_TOLERANCE}, {_present_value_sql(log_growth)}, null)"
        )
        for name, log_growth in (
            ("value", "log_growth"),
            ("nearby", f"(log_growth + {_FINITE_DIFFERENCE_STEP})"),
        )
    }
    newton_step = F.expr(
        f"coalesce({_FINITE_DIFFERENCE_STEP} * try_divide(ln(value / price), ln(try_divide(value, nearby))), 0)"
    )
    solver_df = bond_terms.selectExpr("*", "0d as log_growth", "1d as step")
    for _ in range(_NEWTON_STEPS):
        solver_df = solver_df.withColumns(present_values).withColumn(
            "step", newton_step
        )
        solver_df = solver_df.withColumn("log_growth", F.expr("log_growth + step"))
    max_price, min_price = (
        _present_value_sql(f"{math.log1p(bound / 200)}d")
        for bound in PLAUSIBLE_YIELDS_PCT
    )
    is_plausible = F.expr(f"price between {min_price} and {max_price}")
    # Use a generator (explode) to block predicate pushdown. Spark would otherwise push a downstream filter
    # on the yield through every iteration, growing the expression exponentially.
    yield_pct = F.explode(F.array(F.when(is_plausible, 200 * F.expm1("log_growth"))))
    return solver_df.select(*bond_terms.columns, yield_pct.alias("yield_pct"))


def _present_value_sql(log_growth: str) -> str:
    annuity = f"if({log_growth} = 0, periods, -expm1(-periods * {log_growth}) / expm1({log_growth}))"
    return f"(if(coupon > 0, coupon / 2 * {annuity}, 0) + 100 * exp(-periods * {log_growth}))"
