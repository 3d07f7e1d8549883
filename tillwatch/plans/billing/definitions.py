"""DuckDB reference queries used by the tests to verify the billing results."""

from tillwatch.plans.core.definitions import (
    EXPIRIES,
    INVOICES,
    STORE_DAYS,
    format_month_sql,
)

_TERMS = """
terms AS (
    SELECT DISTINCT invoice_no, store_id, activated_date, expire_date
    FROM payments
    WHERE store_id IS NOT NULL AND activated_date <= expire_date
)"""

NEW_AND_RENEWAL_PAYMENTS_SQL = f"""
WITH {INVOICES}
SELECT invoice_no, store_id, paid_on, CAST(payment_no AS INTEGER) AS payment_no,
       {format_month_sql("min(paid_on) OVER (PARTITION BY store_id)")} AS cohort,
       CAST(paid_on - lag(paid_on) OVER earlier AS INTEGER) AS days_since_previous,
       max(expire_date) OVER earlier AS covered_until,
       CASE WHEN payment_no = 1 THEN 'new'
            WHEN paid_on - covered_until > 30 THEN 'comeback'
            ELSE 'renewal' END AS kind
FROM invoices
WINDOW earlier AS (PARTITION BY store_id ORDER BY payment_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SUBSCRIPTION_PERIODS_SQL = f"""
WITH {_TERMS},
openings AS (
    SELECT DISTINCT store_id, activated_date AS covered_from
    FROM terms t
    WHERE NOT EXISTS (SELECT 1 FROM terms o
                      WHERE o.store_id = t.store_id
                        AND t.activated_date - 1 BETWEEN o.activated_date AND o.expire_date)
),
runs AS (
    SELECT terms.store_id, covered_from, max(expire_date) AS covered_to, count(*) AS invoices
    FROM terms ASOF JOIN openings
      ON terms.store_id = openings.store_id AND activated_date >= covered_from
    GROUP BY ALL
)
SELECT store_id, CAST(row_number() OVER in_order AS INTEGER) AS period_no,
       covered_from, covered_to, invoices,
       CAST(covered_from - lag(covered_to) OVER in_order - 1 AS INTEGER) AS gap_days
FROM runs
WINDOW in_order AS (PARTITION BY store_id ORDER BY covered_from)
"""

RENEWAL_RATE_BY_ACTIVITY_SQL = f"""
WITH {STORE_DAYS}, {EXPIRIES},
judged AS (
    SELECT *, (SELECT count(*) FROM store_days d
               WHERE d.store_id = expiries.store_id AND trx > 8
                 AND trx_date BETWEEN expire_date - 7 AND expire_date) AS good_days
    FROM expiries
    WHERE expire_date BETWEEN DATE '2023-02-08' AND DATE '2023-12-29'
)
SELECT {format_month_sql("expire_date")} AS expiry_month,
       CASE WHEN good_days >= 5 THEN 'Active' ELSE 'Non active' END AS status,
       count(*) AS expiries,
       count(*) FILTER (judged.renewed) AS renewed,
       count(*) FILTER (judged.renewed) / count(*) AS renewal_rate
FROM judged
GROUP BY ALL
"""

SALES_BY_SUBSCRIPTION_STATE_SQL = f"""
WITH {_TERMS},
day_states AS (
    SELECT store_id, trx_date,
           CASE WHEN bool_or(trx_date BETWEEN activated_date AND expire_date) THEN 'covered'
                WHEN bool_or(expire_date < trx_date) THEN 'lapsed'
                WHEN count(expire_date) > 0 THEN 'trial'
                ELSE 'no_terms' END AS state,
           trx_date - max(expire_date) FILTER (expire_date < trx_date) AS days_lapsed
    FROM (SELECT DISTINCT store_id, trx_date FROM sales_daily) LEFT JOIN terms USING (store_id)
    GROUP BY store_id, trx_date
)
SELECT {format_month_sql("trx_date")} AS trx_month, state,
       count(*) AS row_count,
       count(DISTINCT store_id) AS store_count,
       CAST(sum(coalesce(trx_count, 0)) AS BIGINT) AS trx,
       CAST(max(days_lapsed) FILTER (state = 'lapsed') AS INTEGER) AS max_days_lapsed
FROM sales_daily JOIN day_states USING (store_id, trx_date)
WHERE is_paid = 1
GROUP BY ALL
"""
