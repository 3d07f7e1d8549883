"""DuckDB reference queries for the data quality checks, used as expected results in tests."""

from tillwatch.plans.core.definitions import (
    ACTIVE_AS_KNOWN,
    MERCHANTS,
    NOT_BLANK,
    SCORECARDS,
    STARTS,
    days,
    format_month_sql,
    parse_date_sql,
    validate_month_sql,
)

ROSTER_VALIDATION_SQL = f"""
WITH entries AS (
    SELECT *, count(url_id) OVER (PARTITION BY url_id) AS namesakes,
           {validate_month_sql("payment_date")} AS paid_in, {parse_date_sql("onboard_date")} AS onboarded_on
    FROM roster
    WHERE {NOT_BLANK}
),
checked AS (
    SELECT invoice_no, store_id, url_id, unnest([
        CASE WHEN url_id IS NULL THEN 'no_url_id' END,
        CASE WHEN namesakes > 1 THEN 'repeated_url_id' END,
        CASE WHEN store_id IS NULL THEN 'no_store_id' END,
        CASE WHEN {validate_month_sql("period")} IS NULL THEN 'bad_period' END,
        CASE WHEN paid_in IS NULL THEN 'bad_payment_date' END,
        CASE WHEN coalesce(product_count, -1) < 0 THEN 'bad_product_count' END,
        CASE WHEN onboard_date IS NOT NULL AND onboarded_on IS NULL THEN 'bad_onboard_date' END,
        CASE WHEN {format_month_sql("onboarded_on")} < paid_in THEN 'onboard_before_payment' END
    ]) AS issue
    FROM entries
)
SELECT * FROM checked WHERE issue IS NOT NULL
"""

ROSTER_DEDUPLICATE_SQL = f"""
SELECT url_id, count(*) AS entries,
       first(store_id ORDER BY period DESC NULLS LAST, store_id DESC)
           FILTER (store_id IS NOT NULL) AS store_id,
       min({validate_month_sql("payment_date")}) AS acc_date,
       min({parse_date_sql("onboard_date")}) AS onboarded_on,
       max(product_count) AS product_count,
       greatest(count(DISTINCT store_id), count(DISTINCT payment_date),
                count(DISTINCT product_count), count(DISTINCT onboard_date)) > 1 AS conflicting
FROM roster
WHERE url_id IS NOT NULL
GROUP BY url_id
"""

ROSTER_STORE_RECONCILIATION_SQL = """
SELECT pairs.*, stores.url_id AS registered_url,
       CASE WHEN pairs.store_id IS NULL THEN 'no_store_id'
            WHEN stores.store_id IS NULL THEN 'unknown_store'
            WHEN stores.url_id IS NULL THEN 'no_registered_url'
            WHEN pairs.url_id = stores.url_id THEN 'match'
            WHEN lower(nfc_normalize(trim(pairs.url_id, ' ')))
               = lower(nfc_normalize(trim(stores.url_id, ' '))) THEN 'spelling'
            WHEN pairs.url_id IN (SELECT url_id FROM stores) THEN 'other_store'
            ELSE 'different' END AS verdict
FROM (SELECT url_id, store_id, count(*) AS entries
      FROM roster WHERE url_id IS NOT NULL GROUP BY ALL) pairs
LEFT JOIN stores ON stores.store_id = pairs.store_id
"""

ROSTER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {STARTS},
counted AS (
    SELECT coalesce(roster.store_id, starts.store_id) AS store_id, cohort AS first_month,
           count(roster.store_id) AS entries,
           count(*) FILTER (payment_date = cohort) AS agreeing_entries
    FROM roster FULL JOIN starts ON roster.store_id = starts.store_id
    GROUP BY ALL
)
SELECT *, CASE WHEN entries = 0 THEN 'missing_from_roster'
               WHEN first_month IS NULL THEN 'never_paid'
               WHEN agreeing_entries = entries THEN 'ok'
               WHEN agreeing_entries > 0 THEN 'extra_entries'
               ELSE 'wrong_cohort' END AS verdict
FROM counted
WHERE entries > 0 OR first_month BETWEEN '2023-02' AND '2024-01'
"""

SALES_VALIDATION_SQL = """
SELECT * FROM (
    SELECT recap_id, store_id, trx_date,
           CASE WHEN store_id IS NULL THEN 'no_store_id'
                WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
                WHEN trx_date IS NULL THEN 'no_date'
                WHEN trx_date > CAST(loaded_at AS DATE) THEN 'future_date'
                WHEN trx_date < CAST(loaded_at AS DATE) - 365 THEN 'stale_date'
                WHEN coalesce(is_paid, 2) NOT IN (0, 1) THEN 'bad_paid_flag'
                WHEN coalesce(trx_count, -1) < 0 THEN 'bad_count' END AS reason
    FROM sales_daily
)
WHERE reason IS NOT NULL
"""

UNREPORTED_SALES_AUDIT_SQL = """
SELECT trx_date, fate, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       CAST(sum(coalesce(trx_count, 0)) AS BIGINT) AS trx
FROM (
    SELECT sales.*,
           CASE WHEN is_paid IS DISTINCT FROM 1 THEN 'not_paid'
                WHEN sales.store_id IS NULL THEN 'no_store_id'
                WHEN (sales.store_id IN (SELECT store_id FROM roster)) IS NOT TRUE
                    THEN 'not_on_roster'
                WHEN stores.store_id IS NULL THEN 'unknown_store'
                WHEN stores.url_id IN (SELECT url_id FROM roster) THEN 'reported'
                ELSE 'url_not_on_roster' END AS fate
    FROM sales_daily sales LEFT JOIN stores ON stores.store_id = sales.store_id
    WHERE trx_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-28'
)
GROUP BY ALL
"""

REPEATED_SALES_IMPACT_SQL = f"""
WITH {MERCHANTS},
per_day AS (
    SELECT url_id, count(*) AS day_rows, count(DISTINCT (store_id, trx_count)) AS distinct_rows,
           count(*) FILTER (trx_count <= 8) AS low_rows, sum(trx_count) AS trx
    FROM merchant_rows
    WHERE trx_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-28'
    GROUP BY url_id, trx_date
)
SELECT url_id, count(*) FILTER (day_rows > 1) AS repeated_days,
       CAST(sum(day_rows - distinct_rows) AS BIGINT) AS equal_rows,
       CAST(sum(low_rows) + 8 - count(*) AS BIGINT) AS low_by_row,
       count(*) FILTER (trx <= 8) + 8 - count(*) AS low_by_day,
       (low_by_row >= 4) <> (low_by_day >= 4) AS status_differs
FROM per_day
GROUP BY url_id
HAVING max(day_rows) > 1
"""

LATE_SALES_RESTATEMENT_SQL = f"""
WITH {SCORECARDS}, {ACTIVE_AS_KNOWN},
verdicts AS (
    SELECT day, status = 'Active' AS is_active, known.url_id IS NOT NULL AS seemed_active
    FROM scorecards LEFT JOIN active_as_known known USING (url_id, day)
)
SELECT day AS run_date,
       count(*) FILTER (seemed_active) AS active_then,
       count(*) FILTER (is_active) AS active_now,
       count(*) FILTER (is_active AND NOT seemed_active) AS missed_active,
       count(*) FILTER (seemed_active AND NOT is_active) AS false_active
FROM {days("2023-02-08")} LEFT JOIN verdicts USING (day)
GROUP BY day
"""

SALES_ARRIVAL_LAG_SQL = f"""
SELECT *, sum(row_count) OVER (PARTITION BY trx_month ORDER BY lag_days)
          / sum(row_count) OVER (PARTITION BY trx_month) AS arrived_share
FROM (
    SELECT {format_month_sql("trx_date")} AS trx_month,
           CAST(CAST(loaded_at AS DATE) - trx_date AS INTEGER) AS lag_days,
           count(*) AS row_count, CAST(sum(coalesce(trx_count, 0)) AS BIGINT) AS trx
    FROM sales_daily
    WHERE is_paid = 1 AND trx_date IS NOT NULL
    GROUP BY ALL
)
"""
