"""DuckDB reference queries used to verify the exact results of ``analytics``."""

from __future__ import annotations

from parlane.layouts import KEY_RATES
from parlane.plans.feed_health_sql import DAY_PRICES, LOTS, PRICE_JUMPS, finite
from parlane.plans.views_sql import CURRENT_BOND_ANALYTICS, TRADING_DAYS


def _weighted_mean(measure: str) -> str:
    return f"sum(value * {finite(measure)}) / sum(value) FILTER ({finite(measure)} IS NOT NULL) AS {measure}"


DAY_ANALYTICS = f"FROM ({CURRENT_BOND_ANALYTICS}) QUALIFY count(*) OVER (PARTITION BY pricing_dt, cusip_id) = 1"

LONG_LOTS = f"SELECT *, quantity * lot_price / 100 AS value FROM ({LOTS}) WHERE quantity > 0 AND lot_price > 0"

PORTFOLIO_PERIODS = """
SELECT portfolio_id, lag(pricing_dt) OVER (PARTITION BY portfolio_id ORDER BY pricing_dt) AS opening_dt,
       pricing_dt AS closing_dt
FROM (SELECT DISTINCT portfolio_id, pricing_dt FROM security_prices WHERE pricing_dt IS NOT NULL)
QUALIFY opening_dt IS NOT NULL
"""

PORTFOLIO_VALUATION = f"""
SELECT pricing_dt, currency_typ, level,
       if(level LIKE 'portfolio%', portfolio_id, NULL) AS portfolio_id,
       if(level LIKE '%type', security_typ, NULL) AS security_typ,
       count(*) AS lot_count, count(*) - count(quantity * lot_price) AS unvalued_lots,
       sum(quantity * lot_price / 100) AS market_value
FROM (SELECT *, unnest(['portfolio_type', 'portfolio', 'type', 'total']) AS level FROM ({LOTS}))
GROUP BY ALL
"""

PORTFOLIO_RISK = f"""
SELECT pricing_dt, portfolio_id, currency_typ, sum(value) AS market_value,
       sum(if(bonds.load_ts IS NULL, 0, value)) AS covered_value,
       {", ".join(map(_weighted_mean, ("effective_duration", "convexity", "spread_duration", "oas_bps")))}
FROM ({LONG_LOTS}) LEFT JOIN ({DAY_ANALYTICS}) bonds USING (pricing_dt, cusip_id) GROUP BY ALL
"""

PORTFOLIO_KEY_RATE_EXPOSURE = f"""
SELECT pricing_dt, portfolio_id, currency_typ, tenor,
       sum(quantity * lot_price * duration / 1e6) AS dv01, count(*) AS lot_count
FROM ({LONG_LOTS})
JOIN (UNPIVOT ({DAY_ANALYTICS}) ON {", ".join(KEY_RATES)} INTO NAME tenor VALUE duration) USING (pricing_dt, cusip_id)
WHERE {finite("duration")} <> 0 GROUP BY ALL
"""

POSITION_CHANGES = f"""
WITH periods AS ({PORTFOLIO_PERIODS}),
compared AS (
    SELECT portfolio_id, closing_dt, cusip_id, opening_dt,
           bool_or(pricing_dt = opening_dt) AS held_before, bool_or(pricing_dt = closing_dt) AS held_now,
           if(held_before, sum(quantity) FILTER (pricing_dt = opening_dt), 0) AS old_qty,
           if(held_now, sum(quantity) FILTER (pricing_dt = closing_dt), 0) AS new_qty
    FROM (SELECT *, unnest([opening_dt, closing_dt]) AS pricing_dt FROM periods)
    JOIN ({LOTS}) USING (portfolio_id, pricing_dt)
    WHERE cusip_id <> '' GROUP BY portfolio_id, closing_dt, cusip_id, opening_dt
)
SELECT portfolio_id, closing_dt AS pricing_dt, cusip_id, opening_dt AS previous_dt,
       CASE WHEN NOT held_before THEN 'opened' WHEN NOT held_now THEN 'closed'
            WHEN new_qty - old_qty > 0.005 THEN 'increased'
            WHEN old_qty - new_qty > 0.005 THEN 'decreased' END AS change,
       old_qty, new_qty
FROM compared WHERE change IS NOT NULL
"""

PORTFOLIO_MONTHLY_RETURNS = f"""
WITH quotes AS ({DAY_PRICES}),
factors AS (
    SELECT lots.portfolio_id, currency_typ, closing_dt,
           sum(quantity * closing.price) / sum(quantity * opening.price) AS factor
    FROM ({PORTFOLIO_PERIODS}) periods
    JOIN ({LOTS}) lots ON lots.portfolio_id = periods.portfolio_id AND lots.pricing_dt = opening_dt
    JOIN quotes opening ON opening.cusip_id = lots.cusip_id AND opening.pricing_dt = opening_dt
    JOIN quotes closing ON closing.cusip_id = lots.cusip_id AND closing.pricing_dt = closing_dt
    WHERE quantity > 0 GROUP BY ALL
)
SELECT portfolio_id, currency_typ, date_trunc('month', closing_dt)::DATE AS month_start,
       product(factor) AS growth, count(*) AS period_count
FROM factors GROUP BY ALL
"""

ISSUER_CONCENTRATION = f"""
WITH issuers AS (
    SELECT pricing_dt, portfolio_id, currency_typ, cusip_id[1:6] AS issuer, sum(value) AS market_value
    FROM ({LONG_LOTS}) WHERE cusip_id <> '' GROUP BY ALL
),
compared AS (
    SELECT *, lag(market_value) OVER by_value * (1 - 1e-9) > market_value AS opens_tier,
           market_value / sum(market_value) OVER (PARTITION BY pricing_dt, portfolio_id, currency_typ) AS share
    FROM issuers WINDOW by_value AS (PARTITION BY pricing_dt, portfolio_id, currency_typ ORDER BY market_value DESC)
),
tiers AS (
    SELECT *, count(*) FILTER (opens_tier) OVER by_value AS tier
    FROM compared WINDOW by_value AS (PARTITION BY pricing_dt, portfolio_id, currency_typ ORDER BY market_value DESC)
)
SELECT pricing_dt, portfolio_id, currency_typ,
       row_number() OVER (PARTITION BY pricing_dt, portfolio_id, currency_typ ORDER BY tier, issuer)::INT
           AS issuer_rank,
       issuer, market_value, share
FROM tiers QUALIFY issuer_rank <= 5
"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH quotes AS (
    FROM ({DAY_PRICES}) ANTI JOIN (FROM ({PRICE_JUMPS}) WHERE reverted) USING (pricing_dt, cusip_id)
    JOIN ({TRADING_DAYS}) USING (pricing_dt)
),
moves AS (
    SELECT today.pricing_dt AS scenario_dt, today.cusip_id, today.price / earlier.price - 1 AS move
    FROM quotes today JOIN quotes earlier
      ON earlier.cusip_id = today.cusip_id AND earlier.pricing_dt = today.previous_dt
    WHERE today.price <= 2 * earlier.price AND earlier.price <= 2 * today.price
),
losses AS (
    SELECT pricing_dt, portfolio_id, currency_typ, -sum(quantity * price / 100 * coalesce(move, 0)) AS loss
    FROM ({LOTS}) JOIN quotes USING (pricing_dt, cusip_id)
    JOIN (SELECT DISTINCT scenario_dt FROM moves) ON scenario_dt <= pricing_dt
    LEFT JOIN moves USING (scenario_dt, cusip_id)
    WHERE quantity IS NOT NULL GROUP BY pricing_dt, portfolio_id, currency_typ, scenario_dt
),
tails AS (
    SELECT pricing_dt, portfolio_id, currency_typ, count(*) AS scenario_count,
           list(loss ORDER BY loss DESC)[1:(count(*) + 19) // 20] AS worst
    FROM losses GROUP BY ALL HAVING count(*) >= 20
)
SELECT * EXCLUDE (worst), worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall FROM tails
"""
