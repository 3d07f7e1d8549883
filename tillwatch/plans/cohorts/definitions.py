"""DuckDB reference queries used by the tests to verify the cohort analyses."""

from tillwatch.plans.core.definitions import (
    SCORECARDS,
    STARTS,
    STORE_DAYS,
    format_month_sql,
)

_MONTHS = """
months AS (
    SELECT CAST(moment AS DATE) AS month
    FROM generate_series(DATE '2023-02-01', DATE '2024-01-01', INTERVAL 1 MONTH) series(moment)
),
selling_months AS (
    SELECT DISTINCT store_id, CAST(date_trunc('month', trx_date) AS DATE) AS sold_in
    FROM store_days
    WHERE trx > 0
)"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {STORE_DAYS}, {STARTS}, {_MONTHS}
SELECT cohort, CAST(date_diff('month', start, month) AS INTEGER) AS month_no,
       count(*) AS cohort_size, count(sold_in) AS selling_stores,
       count(sold_in) / count(*) AS retention
FROM starts JOIN months ON month >= date_trunc('month', start)
LEFT JOIN selling_months ON selling_months.store_id = starts.store_id AND sold_in = month
WHERE cohort >= '2023-02'
GROUP BY ALL
"""

MONTHLY_GROWTH_ACCOUNTING_SQL = f"""
WITH {STORE_DAYS}, {_MONTHS},
flags AS (
    SELECT month, store_id, bool_or(sold_in = month) AS sells,
           bool_or(sold_in = month - INTERVAL 1 MONTH) AS sold_last_month,
           bool_or(sold_in < month) AS sold_before
    FROM months CROSS JOIN selling_months
    GROUP BY ALL
)
SELECT {format_month_sql("month")} AS trx_month,
       count(*) FILTER (sells) AS selling_stores,
       count(*) FILTER (sells AND NOT sold_before) AS new_stores,
       count(*) FILTER (sells AND sold_last_month) AS retained_stores,
       count(*) FILTER (sells AND sold_before AND NOT sold_last_month) AS returned_stores,
       count(*) FILTER (sold_last_month AND NOT sells) AS lost_stores
FROM months LEFT JOIN flags USING (month)
GROUP BY month
"""

COHORT_RAMP_CURVE_SQL = f"""
WITH {STORE_DAYS}, {STARTS},
weekly AS (
    SELECT cohort, starts.store_id, week_no, CAST(coalesce(sum(trx), 0) AS DOUBLE) AS week_trx
    FROM starts CROSS JOIN (SELECT CAST(n AS INTEGER) AS week_no FROM range(60) r(n))
    LEFT JOIN store_days ON store_days.store_id = starts.store_id
                        AND trx_date BETWEEN start + 7 * week_no AND start + 7 * week_no + 6
    WHERE start >= DATE '2023-02-01' AND start + 7 * week_no + 6 <= DATE '2024-01-28'
    GROUP BY ALL
)
SELECT cohort, week_no, count(*) AS store_count, avg(week_trx) AS mean_trx,
       median(week_trx) AS median_trx, count(*) FILTER (week_trx > 0) / count(*) AS selling_share
FROM weekly
GROUP BY ALL
"""

COHORT_SURVIVAL_SQL = f"""
WITH {STORE_DAYS}, {STARTS},
lives AS (
    SELECT cohort, CAST(max(trx_date) - min(trx_date) AS INTEGER) AS lifetime,
           max(trx_date) <= DATE '2023-12-31' AS has_stopped
    FROM starts JOIN store_days USING (store_id)
    WHERE start >= DATE '2023-02-01' AND trx > 0 AND trx_date BETWEEN start AND DATE '2024-01-28'
    GROUP BY cohort, store_id
),
counted AS (
    SELECT cohort, lifetime_days,
           count(*) FILTER (lifetime >= lifetime_days) AS at_risk,
           count(*) FILTER (lifetime = lifetime_days AND has_stopped) AS stopped,
           count(*) FILTER (lifetime = lifetime_days AND NOT has_stopped) AS censored
    FROM (SELECT DISTINCT cohort, lifetime AS lifetime_days FROM lives) JOIN lives USING (cohort)
    GROUP BY ALL
)
SELECT *, product(1 - stopped / at_risk)
          OVER (PARTITION BY cohort ORDER BY lifetime_days) AS survival
FROM counted
"""

TIME_TO_FIRST_SALE_SQL = f"""
WITH {STORE_DAYS}, {STARTS},
waits AS (
    SELECT cohort AS start_month,
           (SELECT CAST(min(trx_date - start) AS INTEGER) FROM store_days d
            WHERE d.store_id = starts.store_id AND trx > 0
              AND trx_date BETWEEN start AND DATE '2024-01-28') AS wait
    FROM starts
    WHERE start BETWEEN DATE '2023-02-01' AND DATE '2024-01-28'
)
SELECT coalesce(start_month, 'all') AS cohort, count(*) AS store_count, count(wait) AS sold_stores,
       avg(wait) AS mean_days,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_days,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_days
FROM waits
GROUP BY ROLLUP (start_month)
"""

COHORT_WEEKLY_TREND_SQL = f"""
WITH {SCORECARDS},
sundays AS (
    SELECT url_id, day, status = 'Active' AS is_active,
           lag(status = 'Active') OVER (PARTITION BY url_id ORDER BY day) AS was_active
    FROM scorecards
    WHERE dayname(day) = 'Sunday'
),
counted AS (
    SELECT acc_date, day AS run_date, count(*) AS merchants,
           count(*) FILTER (is_active) AS active_merchants,
           CAST(sum(CAST(is_active > was_active AS INTEGER)) AS BIGINT) AS became_active,
           CAST(sum(CAST(is_active < was_active AS INTEGER)) AS BIGINT) AS became_non_active
    FROM members JOIN sundays USING (url_id)
    GROUP BY ALL
)
SELECT *, avg(active_merchants)
          OVER (PARTITION BY acc_date ORDER BY run_date ROWS 3 PRECEDING) AS active_mean_4w
FROM counted
"""
