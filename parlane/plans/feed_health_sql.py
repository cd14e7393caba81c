"""DuckDB reference queries used to verify the exact results of ``feed_health``."""

from __future__ import annotations

from parlane.layouts import KEY_RATES
from parlane.plans.landing_sql import number
from parlane.plans.loads_sql import BOTH_FEEDS
from parlane.plans.views_sql import (
    CURRENT_BOND_ANALYTICS,
    CURRENT_PRICE_ROWS,
    TRADING_DAYS,
)


def finite(value: str) -> str:
    return f"if(isfinite({value}::DOUBLE), {value}, NULL)"


LOTS = f"""
SELECT *, {finite("holdings_qty")} AS quantity, {finite("price_close_amt")} AS lot_price
FROM security_prices WHERE pricing_dt IS NOT NULL
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY pricing_dt, portfolio_id, cusip_id)
"""

DAY_PRICES = f"""
SELECT pricing_dt, cusip_id, max(price_close_amt) AS price FROM ({CURRENT_PRICE_ROWS})
WHERE cusip_id <> '' AND {finite("price_close_amt")} > 0 GROUP BY ALL
"""

FEED_PRESENCE = f"""
SELECT *, CASE WHEN NOT has_bond THEN 'no_bond_data' WHEN NOT has_price THEN 'no_price_data' ELSE 'ready' END AS status
FROM (
    SELECT pricing_dt, EXISTS (FROM bond_analytics WHERE pricing_dt = days.pricing_dt) AS has_bond,
                       EXISTS (FROM security_prices WHERE pricing_dt = days.pricing_dt) AS has_price
    FROM ({TRADING_DAYS}) days
)
"""

MISSING_PORTFOLIO_DAYS = f"""
WITH days AS ({TRADING_DAYS}),
present AS (
    SELECT portfolio_id, pricing_dt AS since,
           lead(pricing_dt) OVER (PARTITION BY portfolio_id ORDER BY pricing_dt) AS back
    FROM (SELECT DISTINCT portfolio_id, pricing_dt FROM security_prices JOIN days USING (pricing_dt))
)
SELECT portfolio_id, min(pricing_dt) AS first_dt, max(pricing_dt) AS last_dt, count(*) AS missing_days
FROM present JOIN days ON since < pricing_dt AND pricing_dt < back GROUP BY portfolio_id, since
"""

FEED_COVERAGE_GAPS = f"""
WITH seen AS (SELECT DISTINCT feed, pricing_dt, cusip_id FROM ({BOTH_FEEDS})),
gaps AS (
    SELECT pricing_dt, cusip_id, if(min(feed) = 'bond', 'price', 'bond') AS missing_feed FROM seen
    WHERE cusip_id IS NOT NULL
      AND pricing_dt IN (SELECT pricing_dt FROM bond_analytics INTERSECT SELECT pricing_dt FROM security_prices)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT *, (SELECT max(pricing_dt) FROM seen
           WHERE feed = missing_feed AND cusip_id = gaps.cusip_id AND pricing_dt < gaps.pricing_dt) AS last_seen_dt
FROM gaps
"""

PAR_HOLDINGS_BREAKS = f"""
SELECT pricing_dt, cusip_id, par_value, held_qty, par_value - held_qty AS difference, portfolio_count
FROM (SELECT pricing_dt, cusip_id, max(par_value) AS par_value FROM ({CURRENT_BOND_ANALYTICS}) GROUP BY ALL)
JOIN (
    SELECT pricing_dt, cusip_id, coalesce(sum(quantity), 0) AS held_qty, count(DISTINCT portfolio_id) AS portfolio_count
    FROM ({LOTS}) GROUP BY ALL
) USING (pricing_dt, cusip_id)
WHERE abs(difference) > 0.5
"""

KEY_RATE_SUM_BREAKS = f"""
SELECT pricing_dt, cusip_id, if(missing_values > 0, 'incomplete', 'mismatch') AS finding, missing_values, gap
FROM (
    SELECT *, (19 - list_count([{", ".join(map(finite, ("effective_duration", *KEY_RATES)))}]))::INT AS missing_values,
           if(missing_values = 0, round({" + ".join(KEY_RATES)} - effective_duration, 4), NULL) AS gap
    FROM ({CURRENT_BOND_ANALYTICS}) WHERE cusip_id IS NOT NULL
)
WHERE missing_values > 0 OR abs(gap) > 0.1
"""

ACCRUAL_BREAKS = f"""
SELECT pricing_dt, cusip_id, accrual_amt, abs(par_value * {finite("coupon_pct")} / 100) AS annual_coupon,
       if(accrued IS NULL, 'not_a_number', 'above_annual_coupon') AS finding
FROM (SELECT *, replace(accrual_amt, ',', '') AS digits, {number("digits")} AS accrued FROM ({CURRENT_BOND_ANALYTICS}))
WHERE cusip_id IS NOT NULL AND accrual_amt <> '' AND (accrued IS NULL OR abs(accrued) > annual_coupon)
"""

PRICE_RESTATEMENTS = f"""
SELECT pricing_dt, cusip_id, load_ts, lag(load_ts) OVER loads AS previous_load_ts,
       lag(new_price) OVER loads AS old_price, new_price, is_manual
FROM (
    SELECT pricing_dt, cusip_id, load_ts, max({finite("price_close_amt")}) AS new_price,
           bool_or(inv_source_cd LIKE '%-X') AS is_manual
    FROM security_prices WHERE pricing_dt IS NOT NULL GROUP BY ALL
)
WINDOW loads AS (PARTITION BY pricing_dt, cusip_id ORDER BY load_ts)
QUALIFY previous_load_ts IS NOT NULL AND old_price IS DISTINCT FROM new_price
"""

SECURITY_ATTRIBUTE_HISTORY = """
WITH daily AS (
    FROM security_prices WHERE pricing_dt IS NOT NULL AND '' NOT IN (cusip_id, security_nm, security_typ, currency_typ)
    QUALIFY row_number() OVER (
        PARTITION BY cusip_id, pricing_dt ORDER BY load_ts DESC, security_nm DESC, security_typ DESC, currency_typ DESC
    ) = 1
),
marked AS (
    SELECT *, lead(pricing_dt) OVER history AS next_dt,
           row_number() OVER history
           - row_number() OVER (PARTITION BY cusip_id, security_nm, security_typ, currency_typ ORDER BY pricing_dt)
           AS island
    FROM daily WINDOW history AS (PARTITION BY cusip_id ORDER BY pricing_dt)
)
SELECT cusip_id, min(pricing_dt) AS valid_from, last(next_dt ORDER BY pricing_dt) AS valid_to,
       security_nm, security_typ, currency_typ, count(*) AS days_seen
FROM marked GROUP BY cusip_id, security_nm, security_typ, currency_typ, island
"""

STALE_PRICE_RUNS = f"""
SELECT cusip_id, min(pricing_dt) AS first_dt, max(pricing_dt) AS last_dt, count(*) AS priced_days, price
FROM (
    SELECT *, row_number() OVER (PARTITION BY cusip_id ORDER BY pricing_dt)
              - row_number() OVER (PARTITION BY cusip_id, price ORDER BY pricing_dt) AS island
    FROM ({DAY_PRICES}) JOIN ({TRADING_DAYS}) USING (pricing_dt)
)
GROUP BY cusip_id, price, island HAVING count(*) >= 5
"""

PRICE_JUMPS = f"""
SELECT cusip_id, pricing_dt, previous_dt, previous_price, price, price / previous_price - 1 AS change,
       abs(next_price / previous_price - 1) <= 0.02 AS reverted
FROM (
    SELECT *, lag(pricing_dt) OVER history AS previous_dt, lag(price) OVER history AS previous_price,
           lead(price) OVER history AS next_price
    FROM ({DAY_PRICES}) WINDOW history AS (PARTITION BY cusip_id ORDER BY pricing_dt)
)
WHERE abs(change) > 0.05
"""

PRICE_CARRY_FORWARD = f"""
WITH carried AS (
    SELECT wanted.*, price, quotes.pricing_dt AS price_dt
    FROM (SELECT DISTINCT pricing_dt, cusip_id FROM bond_analytics WHERE cusip_id IS NOT NULL) wanted
    ASOF LEFT JOIN ({DAY_PRICES}) quotes ON wanted.cusip_id = quotes.cusip_id AND wanted.pricing_dt >= quotes.pricing_dt
)
SELECT carried.*, if(price_dt IS NULL, NULL, count(days.pricing_dt)) AS age_trading_days
FROM carried LEFT JOIN ({TRADING_DAYS}) days ON days.pricing_dt > price_dt AND days.pricing_dt <= carried.pricing_dt
GROUP BY carried.pricing_dt, cusip_id, price, price_dt
"""
