"""DuckDB reference queries used to verify the results of ``exports``, computed per run.

Run timestamp, output path and free-text columns are excluded.
"""

from __future__ import annotations

from parlane.layouts import ANALYTICS
from parlane.plans.landing_sql import PARSED
from parlane.plans.loads_sql import MERGE_BOND_REDELIVERIES, MERGE_PRICE_REDELIVERIES
from parlane.plans.views_sql import (
    ANALYTICS_LIST,
    CURRENT_PRICE_ROWS,
    DELIVERY_BASE,
    FIXED_INCOME_DAYS,
    REQUESTED_RUN_DATES,
    RUN_WINDOWS,
    scale_price_sql,
)


def unbounded_runs_sql(run_dates: str) -> str:
    """Build SQL for runs with no as-of cutoff, so that all loads are included."""
    return f"SELECT NULL::BIGINT AS request_id, run_dt, 'infinity'::TIMESTAMP AS requested_ts FROM ({run_dates})"


def export_ctes(
    runs: str, bonds: str = "bond_analytics", prices: str = "security_prices"
) -> str:
    """Build the CTEs that compute the ``verdicts`` and ``delivered`` rows for the given runs."""
    return f"""
    runs AS MATERIALIZED (
        SELECT row_number() OVER () AS run_no, * FROM ({runs}) LEFT JOIN ({RUN_WINDOWS}) USING (run_dt)
    ),
    seen_bonds AS (
        SELECT run_no, b.* FROM runs JOIN {bonds} b ON pricing_dt = expected_dt AND load_ts <= requested_ts
        QUALIFY load_ts = max(load_ts) OVER (PARTITION BY run_no, cusip_id)
    ),
    seen_prices AS (
        SELECT DISTINCT run_no, pricing_dt, cusip_id, {scale_price_sql("price_close_amt")} AS prices
        FROM (SELECT *, unnest([expected_dt, holiday_dt]) AS pricing_dt FROM runs) JOIN {prices} USING (pricing_dt)
        WHERE load_ts <= requested_ts
        QUALIFY load_ts = max(load_ts) OVER (PARTITION BY run_no, pricing_dt, cusip_id)
    ),
    base AS (FROM seen_bonds JOIN seen_prices USING (run_no, pricing_dt, cusip_id)),
    gates AS (
        SELECT run_no, coalesce(sum(listed), 0)::BIGINT AS base_rows, coalesce(sum(bad), 0)::BIGINT AS bad_price_rows,
               count(*) FILTER (listed > 1) AS duplicate_cusips
        FROM runs LEFT JOIN (
            SELECT run_no, cusip_id, count(*) AS listed, count(*) FILTER (coalesce(prices, 0) = 0) AS bad
            FROM base GROUP BY ALL
        ) USING (run_no)
        GROUP BY ALL
    ),
    verdicts AS (
        SELECT *, CASE WHEN expected_dt IS NULL THEN 'no_expected_date'
                       WHEN run_no NOT IN (SELECT run_no FROM seen_bonds) THEN 'no_bond_data'
                       WHEN NOT EXISTS (FROM seen_prices p WHERE p.run_no = runs.run_no AND pricing_dt = expected_dt)
                       THEN 'no_price_data'
                       WHEN bad_price_rows > 0 THEN 'bad_price'
                       WHEN duplicate_cusips > 0 THEN 'duplicate_key'
                       WHEN base_rows = 0 THEN 'empty'
                       ELSE 'exported' END AS verdict
        FROM runs JOIN gates USING (run_no)
    ),
    swaps AS (
        SELECT run_no, cusip_id, max(prices) AS new_price
        FROM (SELECT run_no, cusip_id, prices FROM seen_prices JOIN runs USING (run_no) WHERE pricing_dt = holiday_dt
              EXCEPT
              SELECT run_no, cusip_id, prices FROM seen_prices JOIN runs USING (run_no) WHERE pricing_dt = expected_dt)
        GROUP BY ALL
    ),
    passed AS (FROM base JOIN verdicts USING (run_no) WHERE verdict = 'exported'),
    delivered AS (
        SELECT run_no, request_id, requested_ts, run_dt,
               strftime(expected_dt, '%Y%m%d') AS pricing_date, cusip_id AS cusip9, prices, {ANALYTICS_LIST}
        FROM passed
        UNION ALL
        SELECT run_no, request_id, requested_ts, run_dt,
               strftime(holiday_dt, '%Y%m%d'), cusip_id, coalesce(new_price, prices), {ANALYTICS_LIST}
        FROM passed LEFT JOIN swaps USING (run_no, cusip_id) WHERE holiday_dt IS NOT NULL
    )
    """


BUSINESS_DAYS = f"SELECT calendar_dt AS run_dt FROM ({FIXED_INCOME_DAYS}) WHERE isodow(calendar_dt) <= 5"
SCHEDULED_EXPORTS = export_ctes(unbounded_runs_sql(BUSINESS_DAYS))
MERGED_FEEDS = f"merged_bonds AS ({MERGE_BOND_REDELIVERIES}), merged_prices AS ({MERGE_PRICE_REDELIVERIES})"
SCALED_PRICES = f"""
SELECT DISTINCT pricing_dt, cusip_id, {scale_price_sql("price_close_amt")} AS prices FROM ({CURRENT_PRICE_ROWS})
"""

_DELIVERED_ROWS = "SELECT * EXCLUDE (run_no, request_id, requested_ts) FROM delivered"
_FIRST_RUN_OF_2024 = "SELECT DATE '2024-01-02' AS run_dt"
_REQUESTS_THEN_AND_NOW = f"""
SELECT request_id, run_dt, requested_ts FROM ({REQUESTED_RUN_DATES}) UNION {unbounded_runs_sql(REQUESTED_RUN_DATES)}
"""

EXPORT_DAILY_DELIVERY = (
    f"WITH {export_ctes(unbounded_runs_sql(_FIRST_RUN_OF_2024))} {_DELIVERED_ROWS}"
)

EXPORT_BACKFILL = f"WITH {SCHEDULED_EXPORTS} {_DELIVERED_ROWS}"

EXPORT_AUDIT_LOG = f"""
SELECT run_dt, count(DISTINCT pricing_date) AS pricing_dt_count,
       min(pricing_date)::BIGINT AS min_pricing_dt, max(pricing_date)::BIGINT AS max_pricing_dt,
       count(*) AS row_count, count(DISTINCT (cusip9, pricing_date)) AS cusip_date_combo_count,
       'DailyFSAttr_' || strftime(run_dt, '%Y%m%d') || '.csv' AS output_file_name
FROM ({EXPORT_BACKFILL}) GROUP BY run_dt
"""

EXPORT_REQUESTED_RUNS = f"""
WITH {export_ctes(REQUESTED_RUN_DATES)}
SELECT request_id, run_dt, requested_ts, expected_dt, verdict,
       (SELECT count(*) FROM delivered WHERE run_no = verdicts.run_no) AS row_count
FROM verdicts
"""

EXPORT_ARCHIVE_VERSIONS = (
    f"WITH {export_ctes(REQUESTED_RUN_DATES)} SELECT * EXCLUDE (run_no) FROM delivered"
)

LANDING_TO_DELIVERY = f"""
WITH {MERGED_FEEDS}, {export_ctes(unbounded_runs_sql(BUSINESS_DAYS), "merged_bonds", "merged_prices")} {_DELIVERED_ROWS}
"""

COMBINED_LOAD_AND_EXPORT = f"""
SELECT *, '2024-01-05' AS processing_date FROM ({DELIVERY_BASE})
WHERE pricing_date IN (SELECT strftime(expected_dt, '%Y%m%d') FROM ({RUN_WINDOWS}) WHERE run_dt = DATE '2024-01-05')
"""

EXPORT_RUN_VERDICTS = f"""
WITH {SCHEDULED_EXPORTS}
SELECT run_dt, expected_dt, holiday_dt, base_rows, bad_price_rows, duplicate_cusips, verdict FROM verdicts
"""

CHECK_RESULTS_LOG = f"""
WITH {PARSED}
SELECT feed || '_file' AS stage, file_path AS subject, file_id, verdict AS rule,
       if(verdict = 'unreadable', 'critical', 'condition_error') AS severity
FROM judged WHERE verdict <> 'accepted'
UNION ALL
SELECT 'export', run_dt::VARCHAR, NULL, verdict, 'condition_error'
FROM ({EXPORT_RUN_VERDICTS}) WHERE verdict IN ('bad_price', 'duplicate_key')
"""

DELIVERY_GATE_OFFENDERS = f"""
SELECT pricing_date, cusip9, rule, row_count, min_price, max_price, bond_file, price_file
FROM (
    SELECT *, unnest(rules) AS rule
    FROM (
        SELECT pricing_date, cusip9, count(*) AS row_count, min(prices) AS min_price, max(prices) AS max_price,
               min(bondedge_source_file_path_txt) AS bond_file, min(bloomberg_source_file_path_txt) AS price_file,
               count(DISTINCT coalesce(prices::VARCHAR, 'none')) AS price_count,
               [if(count(prices) < row_count, 'missing_price', NULL), if(bool_or(prices = 0), 'zero_price', NULL),
                if(price_count > 1, 'conflicting_prices', NULL),
                if(row_count > price_count, 'repeated_analytics', NULL)] AS rules
        FROM ({DELIVERY_BASE}) GROUP BY pricing_date, cusip9
    )
)
WHERE rule IS NOT NULL
"""

HOLIDAY_PRICE_CHANGES = f"""
WITH runs AS (FROM ({RUN_WINDOWS}) WHERE isodow(run_dt) <= 5), quotes AS ({SCALED_PRICES})
SELECT *, count(*) OVER of_cusip AS changed_prices, coalesce(prices = max(prices) OVER of_cusip, false) AS chosen
FROM (SELECT run_dt, expected_dt, holiday_dt, cusip_id AS cusip9, prices
      FROM runs JOIN quotes ON pricing_dt = holiday_dt
      EXCEPT
      SELECT run_dt, expected_dt, holiday_dt, cusip_id, prices
      FROM runs JOIN quotes ON pricing_dt = expected_dt)
WINDOW of_cusip AS (PARTITION BY run_dt, cusip9)
"""

HOLIDAY_COPIES_ALL_HOLIDAYS = f"""
WITH {SCHEDULED_EXPORTS}
SELECT run_dt, calendar_dt AS holiday_dt, passed.cusip_id AS cusip9, passed.prices AS base_price,
       coalesce(max(quotes.prices), passed.prices) AS prices, count(quotes.prices) > 0 AS swapped
FROM passed
JOIN ({FIXED_INCOME_DAYS}) ON trading_date_typ = 'holiday' AND calendar_dt BETWEEN expected_dt AND run_dt
LEFT JOIN ({SCALED_PRICES}) quotes
       ON quotes.pricing_dt = calendar_dt AND quotes.cusip_id = passed.cusip_id AND quotes.prices <> passed.prices
GROUP BY run_dt, calendar_dt, passed.cusip_id, passed.prices
"""

EXPORT_ALL_HOLIDAYS = f"""
WITH originals AS (FROM ({EXPORT_BACKFILL}) QUALIFY pricing_date = min(pricing_date) OVER (PARTITION BY run_dt))
FROM originals
UNION ALL
SELECT run_dt, strftime(holiday_dt, '%Y%m%d'), cusip9, copies.prices, {ANALYTICS_LIST}
FROM originals JOIN ({HOLIDAY_COPIES_ALL_HOLIDAYS}) copies USING (run_dt, cusip9)
"""

DELIVERY_DAY_OVER_DAY = f"""
WITH {SCHEDULED_EXPORTS},
listed AS (SELECT DISTINCT expected_dt AS day, cusip_id, prices, par_value FROM passed),
steps AS (
    SELECT day AS pricing_dt, lag(day) OVER (ORDER BY day) AS previous_dt FROM (SELECT DISTINCT day FROM listed)
    QUALIFY previous_dt IS NOT NULL
)
SELECT pricing_dt, previous_dt, cusip_id AS cusip9,
       if(day = pricing_dt, 'added', 'dropped') AS change, prices, par_value
FROM (SELECT *, unnest([pricing_dt, previous_dt]) AS day FROM steps) JOIN listed USING (day)
QUALIFY count(*) OVER (PARTITION BY pricing_dt, cusip_id) = 1
"""

DELIVERIES_TO_RESEND = f"""
WITH {export_ctes(_REQUESTS_THEN_AND_NOW)},
last_sent AS (
    FROM verdicts WHERE verdict = 'exported' AND request_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_dt ORDER BY requested_ts DESC, request_id DESC) = 1
),
sent AS (FROM delivered WHERE run_no IN (SELECT run_no FROM last_sent)),
today AS (FROM delivered WHERE request_id IS NULL)
SELECT run_dt, last_sent.request_id,
       count(*) FILTER (sent.run_no IS NULL) AS added_rows,
       count(*) FILTER (today.run_no IS NULL) AS removed_rows,
       count(*) FILTER (sent.prices <> today.prices) AS repriced_rows,
       count(sent.run_no + today.run_no) FILTER (
           {" OR ".join(f"sent.{name} IS DISTINCT FROM today.{name}" for name in ANALYTICS)}
       ) AS restated_rows
FROM sent FULL JOIN today USING (run_dt, pricing_date, cusip9) JOIN last_sent USING (run_dt)
GROUP BY ALL HAVING added_rows + removed_rows + repriced_rows + restated_rows > 0
"""
