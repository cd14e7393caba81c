"""Reference DuckDB SQL for validating ``views``."""

from __future__ import annotations

from parlane.layouts import ANALYTICS

ANALYTICS_LIST = ", ".join(ANALYTICS)


def strict_date_sql(text: str, fmt: str) -> str:
    """Return SQL that parses ``text`` as a date, yielding null unless it exactly matches the strftime format."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"if(strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0, {parsed}::DATE, NULL)"


def scale_price_sql(price: str) -> str:
    rounded = f"round(try_cast({price}::VARCHAR AS DECIMAL(38, 25)), 8)::DECIMAL(20, 8)"
    return f"if(isfinite({price}) AND abs({price}) < 1e7, try(round({rounded} * 0.01, 8)::DECIMAL(15, 8)), NULL)"


FIXED_INCOME_DAYS = (
    "SELECT * FROM trading_calendar WHERE asset_class_desc = 'fixed income'"
)

TRADING_DAYS = f"""
SELECT calendar_dt AS pricing_dt, lag(calendar_dt) OVER (ORDER BY calendar_dt) AS previous_dt
FROM ({FIXED_INCOME_DAYS}) WHERE trading_date_typ = 'trading'
"""

TRADING_CALENDAR_EXTENSION = """
WITH ends AS (FROM trading_calendar QUALIFY calendar_dt = max(calendar_dt) OVER (PARTITION BY asset_class_desc)),
days AS (
    SELECT asset_class_desc, trading_day_num AS last_num,
           unnest(generate_series(calendar_dt + 1, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS calendar_dt
    FROM ends
),
typed AS (
    SELECT *, CASE WHEN isodow(calendar_dt) > 5 THEN 'weekend'
                   WHEN EXISTS (FROM market_closures c
                                WHERE closure_dt = calendar_dt AND c.asset_class_desc = days.asset_class_desc)
                   THEN 'holiday' ELSE 'trading' END AS trading_date_typ
    FROM days
)
SELECT calendar_dt, asset_class_desc,
       last_num + count(*) FILTER (trading_date_typ = 'trading')
                  OVER (PARTITION BY asset_class_desc ORDER BY calendar_dt) AS trading_day_num,
       trading_date_typ
FROM typed
"""

RUN_WINDOWS = f"""
WITH days AS ({FIXED_INCOME_DAYS}),
expected AS (
    SELECT run.calendar_dt AS run_dt, max(below.calendar_dt) AS expected_dt
    FROM days run
    LEFT JOIN days below ON below.trading_day_num = run.trading_day_num - 1 AND below.trading_date_typ = 'trading'
    GROUP BY ALL
)
SELECT run_dt, expected_dt, min(calendar_dt) AS holiday_dt, count(calendar_dt) AS holiday_count
FROM expected LEFT JOIN days ON trading_date_typ = 'holiday' AND calendar_dt BETWEEN expected_dt AND run_dt
GROUP BY ALL
"""

REQUESTED_RUN_DATES = f"""
WITH asked AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS document,
           {strict_date_sql("(document ->> '$.current_date')", "%Y-%m-%d")} AS one_day,
           {strict_date_sql("(document ->> '$.start_date')", "%Y-%m-%d")} AS first_day,
           {strict_date_sql("(document ->> '$.end_date')", "%Y-%m-%d")} AS last_day
    FROM (SELECT DISTINCT * FROM export_requests)
)
SELECT request_id, one_day AS run_dt, 'daily' AS mode, requested_ts FROM asked WHERE one_day IS NOT NULL
UNION ALL
SELECT request_id, run_dt, 'backfill', requested_ts
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS run_dt FROM asked)
WHERE one_day IS NULL AND isodow(run_dt) <= 5
"""

NEWEST_BOND_LOAD = "SELECT * FROM bond_analytics QUALIFY load_ts = max(load_ts) OVER (PARTITION BY pricing_dt)"

NEWEST_PRICE_LOAD = """
SELECT * FROM security_prices WHERE pricing_dt IS NOT NULL
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY pricing_dt)
"""

CURRENT_PRICE_ROWS = """
SELECT * FROM security_prices WHERE pricing_dt IS NOT NULL
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY pricing_dt, cusip_id)
"""

CURRENT_BOND_ANALYTICS = """
SELECT * FROM bond_analytics QUALIFY load_ts = max(load_ts) OVER (PARTITION BY pricing_dt, cusip_id)
"""

DELIVERY_BASE = f"""
WITH priced AS (
    SELECT *, {scale_price_sql("price_close_amt")} AS prices FROM ({CURRENT_PRICE_ROWS})
    QUALIFY row_number() OVER (
        PARTITION BY pricing_dt, cusip_id, prices ORDER BY inv_source_file_path_txt, inv_source_file_nm
    ) = 1
)
SELECT strftime(pricing_dt, '%Y%m%d') AS pricing_date, cusip_id AS cusip9, prices, {ANALYTICS_LIST},
       bonds.inv_source_file_nm AS bondedge_source_file_nm,
       priced.inv_source_file_nm AS bloomberg_source_file_nm,
       bonds.inv_source_file_path_txt AS bondedge_source_file_path_txt,
       priced.inv_source_file_path_txt AS bloomberg_source_file_path_txt,
       trading_day_num
FROM ({CURRENT_BOND_ANALYTICS}) bonds
JOIN priced USING (pricing_dt, cusip_id)
JOIN ({FIXED_INCOME_DAYS}) ON calendar_dt = pricing_dt
"""

DELIVERY_OVERVIEW = f"""
SELECT pricing_date, trading_date_typ, count(*) AS base_rows, min(prices) AS lowest_price,
       max(prices) AS highest_price, max(oas_bps) AS widest_spread
FROM ({DELIVERY_BASE}) JOIN ({FIXED_INCOME_DAYS}) ON strftime(calendar_dt, '%Y%m%d') = pricing_date
GROUP BY ALL
"""
