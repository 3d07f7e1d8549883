"""Exact reference queries in DuckDB SQL, used by the tests to validate the estimates."""

from tillwatch.plans.core.definitions import STARTS, STORE_DAYS, days, format_month_sql

_SELLING = f"""
selling AS (
    SELECT store_id, trx_date, {format_month_sql("trx_date")} AS month, trx_count
    FROM sales_daily
    WHERE is_paid = 1 AND trx_count > 0 AND store_id IS NOT NULL AND trx_date IS NOT NULL
)"""

EXACT_COHORT_REACH_SQL = f"""
WITH {STARTS}, {_SELLING}
SELECT coalesce(start_month, 'all') AS cohort, coalesce(month, 'all') AS trx_month,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS trx,
       count(DISTINCT store_id) AS selling_stores
FROM (SELECT selling.*, coalesce(cohort, 'none') AS start_month
      FROM selling LEFT JOIN starts USING (store_id))
GROUP BY CUBE (start_month, month)
"""

EXACT_ROLLING_STORES_SQL = f"""
WITH {_SELLING}
SELECT day AS run_date,
       count(*) FILTER (trx_date = day) AS rows_1d,
       count(DISTINCT store_id) FILTER (trx_date = day) AS stores_1d,
       count(DISTINCT store_id) FILTER (trx_date >= day - 7) AS stores_8d,
       count(DISTINCT store_id) AS stores_30d
FROM {days("2023-02-01")} LEFT JOIN selling ON trx_date BETWEEN day - 29 AND day
GROUP BY day
"""

DAILY_TOTALS_BY_MONTH_SQL = f"""
WITH {STORE_DAYS}
SELECT {format_month_sql("trx_date")} AS trx_month, list(trx) AS totals FROM store_days GROUP BY ALL
UNION ALL
SELECT 'all', list(trx) FROM store_days
"""

APPROX_DOMINANT_STORES_SQL = f"""
WITH {_SELLING}
SELECT *, CAST(sum(estimated_trx) OVER (PARTITION BY trx_month) AS BIGINT) AS month_trx
FROM (SELECT month AS trx_month, store_id, CAST(sum(trx_count) AS BIGINT) AS estimated_trx
      FROM selling GROUP BY ALL)
QUALIFY 200 * CAST(estimated_trx AS HUGEINT) >= month_trx
"""

START_PROFILES_SQL = f"""
WITH {STARTS}, {STORE_DAYS}
SELECT starts.store_id, start >= DATE '2023-11-01' AS is_recent,
       list(ln(1 + greatest(coalesce(trx, 0), 0)) ORDER BY age) AS profile
FROM starts CROSS JOIN (SELECT CAST(n AS INTEGER) AS age FROM range(28) r(n))
LEFT JOIN store_days ON store_days.store_id = starts.store_id AND trx_date = start + age
WHERE start BETWEEN DATE '2023-02-01' AND DATE '2024-01-01'
GROUP BY starts.store_id, start
HAVING max(trx) > 0
"""
