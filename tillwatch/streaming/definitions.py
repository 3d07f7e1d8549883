"""DuckDB reference queries that the tests use to verify each streaming job's final output."""

from tillwatch.plans.core.definitions import (
    ACTIVE_AS_KNOWN,
    INVOICES,
    MERCHANTS,
    SCORECARDS,
    STORE_DAYS,
    days,
    format_month_sql,
    parse_date_sql,
)
from tillwatch.plans.upkeep.definitions import (
    ROSTER_EDITS_UPSERT_SQL,
    SALES_CHANGES_MERGE_SQL,
)

STREAM_DAILY_TOTALS_SQL = """
SELECT *, CAST(trx_count <= 8 AS INTEGER) AS flag_low_sales
FROM (
    SELECT store_id, trx_date, CAST(sum(coalesce(trx_count, 0)) AS BIGINT) AS trx_count,
           count(*) AS row_count, max(loaded_at) AS last_loaded_at
    FROM sales_daily
    WHERE is_paid = 1 AND store_id IS NOT NULL AND trx_date IS NOT NULL
    GROUP BY ALL
)
"""

STREAM_ACTIVATION_DATES_SQL = f"""
WITH {STORE_DAYS},
active_dates AS (
    SELECT store_id, trx_date + CAST(n AS INTEGER) AS day
    FROM store_days CROSS JOIN range(8) r(n)
    WHERE trx > 8
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, CAST(activated_on - first_sale_on AS INTEGER) AS days_to_activate
FROM (SELECT store_id, min(trx_date) AS first_sale_on FROM store_days WHERE trx > 0 GROUP BY ALL)
JOIN (SELECT store_id, min(day) AS activated_on FROM active_dates GROUP BY ALL) USING (store_id)
"""

STREAM_SELLING_SPELLS_SQL = """
WITH selling AS (
    SELECT store_id, trx_date, sum(trx_count) AS orders,
           trx_date - lag(trx_date) OVER (PARTITION BY store_id ORDER BY trx_date) AS days_apart
    FROM sales_daily
    WHERE is_paid = 1 AND trx_count > 0 AND store_id IS NOT NULL AND trx_date <= DATE '2024-01-28'
    GROUP BY store_id, trx_date
)
SELECT store_id, min(trx_date) AS first_day, max(trx_date) AS last_day, count(*) AS selling_days,
       CAST(sum(orders) AS BIGINT) AS trx, max(trx_date) <= DATE '2024-01-20' AS ended
FROM (SELECT *, count(*) FILTER (days_apart > 8)
                OVER (PARTITION BY store_id ORDER BY trx_date) AS spell
      FROM selling)
GROUP BY store_id, spell
"""

STREAM_COHORT_ACTIVITY_SQL = f"""
WITH {SCORECARDS}
SELECT acc_date, count(*) AS store_acq,
       count(*) FILTER (status = 'Active') AS active_merchant,
       count(*) FILTER (status = 'Non active') AS non_active_merchant,
       active_merchant / store_acq AS active_share
FROM members JOIN scorecards USING (url_id)
WHERE day = DATE '2024-01-28'
GROUP BY acc_date
"""

STREAM_REPORT_HISTORY_SQL = f"""
WITH {MERCHANTS}, {ACTIVE_AS_KNOWN}
SELECT day AS data_collection_date, acc_date, count(*) AS store_acq,
       count(known.url_id) AS active_merchant
FROM members CROSS JOIN {days("2023-02-08")}
LEFT JOIN active_as_known known USING (url_id, day)
GROUP BY day, acc_date
"""

STREAM_ONBOARDING_FUNNEL_SQL = f"""
SELECT acc_date, count(*) AS store_acq,
       count(*) FILTER (path = 'support') AS by_support,
       count(*) FILTER (path = 'self') AS self_onboard,
       count(*) FILTER (path = 'none') AS not_onboarded
FROM (
    SELECT payment_date AS acc_date,
           CASE WHEN count({parse_date_sql("onboard_date")}) > 0 THEN 'support'
                WHEN max(product_count) > 5 THEN 'self'
                ELSE 'none' END AS path
    FROM ({ROSTER_EDITS_UPSERT_SQL})
    WHERE url_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY payment_date, url_id
)
GROUP BY acc_date
"""

STREAM_NEW_MERCHANTS_SQL = f"""
WITH {INVOICES}
SELECT store_id, stores.url_id, invoice_no, paid_on, data_channel, {format_month_sql("paid_on")} AS cohort,
       count(*) OVER (PARTITION BY store_id) - 1 AS renewals
FROM invoices LEFT JOIN stores USING (store_id)
QUALIFY payment_no = 1
"""

STREAM_SALES_AFTER_PAYMENT_SQL = f"""
WITH {INVOICES}
SELECT invoice_no, invoices.store_id, paid_on, min(trx_date) AS first_sale_on,
       count(DISTINCT trx_date) AS selling_days,
       CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS trx
FROM invoices
LEFT JOIN (SELECT * FROM sales_daily WHERE is_paid = 1 AND trx_count > 0) sales
       ON sales.store_id = invoices.store_id AND trx_date BETWEEN paid_on AND paid_on + 13
GROUP BY ALL
"""

STREAM_ARRIVAL_MONITOR_SQL = """
SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count,
       count(DISTINCT store_id) AS store_count,
       count(*) FILTER (store_id IS NULL OR trx_date IS NULL
                        OR is_paid IS NULL OR trx_count IS NULL) AS incomplete_rows,
       count(*) FILTER (CAST(loaded_at AS DATE) - trx_date > 7) AS too_late_rows
FROM sales_daily
GROUP BY ALL
"""

STREAM_SALES_CORRECTIONS_SQL = f"""
SELECT store_id, trx_date,
       CAST(coalesce(sum(trx_count) FILTER (NOT is_new), 0) AS BIGINT) AS old_trx,
       CAST(coalesce(sum(trx_count) FILTER (is_new), 0) AS BIGINT) AS new_trx,
       (old_trx <= 8) <> (new_trx <= 8) AS flag_changed
FROM (SELECT *, false AS is_new FROM sales_daily
      UNION ALL BY NAME
      SELECT *, true AS is_new FROM ({SALES_CHANGES_MERGE_SQL}))
WHERE is_paid = 1 AND store_id IS NOT NULL AND trx_date IS NOT NULL
GROUP BY store_id, trx_date
HAVING old_trx <> new_trx
"""
