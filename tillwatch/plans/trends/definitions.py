"""DuckDB reference queries for the sales analyses, used by the tests."""

from tillwatch.plans.core.definitions import STORE_DAYS, days, format_month_sql

_DENSE_STORE_DAYS = f"""{STORE_DAYS},
every_day AS (
    SELECT store_id, trx_date, coalesce(trx, 0) AS trx
    FROM (SELECT DISTINCT store_id FROM store_days)
    CROSS JOIN (SELECT day AS trx_date FROM {days("2023-02-01")})
    LEFT JOIN store_days USING (store_id, trx_date)
),
since_first_sale AS (
    SELECT * FROM every_day
    QUALIFY max(trx) OVER (PARTITION BY store_id ORDER BY trx_date) > 0
)"""

LOW_SALES_STREAKS_SQL = f"""
WITH {_DENSE_STORE_DAYS},
streaks AS (
    SELECT store_id, min(trx_date) AS low_from, max(trx_date) AS low_to, count(*) AS length
    FROM (SELECT *, count(*) FILTER (trx > 8) OVER (PARTITION BY store_id ORDER BY trx_date) AS good
          FROM since_first_sale)
    WHERE trx <= 8
    GROUP BY store_id, good
)
SELECT store_id, first_sale_on, count(length) AS streaks,
       CAST(coalesce(max(length), 0) AS INTEGER) AS longest_days,
       first(low_from ORDER BY length DESC, low_from) AS longest_from,
       CAST(coalesce(max(length) FILTER (low_to = DATE '2024-01-28'), 0) AS INTEGER) AS current_days
FROM (SELECT store_id, min(trx_date) AS first_sale_on FROM since_first_sale GROUP BY store_id)
LEFT JOIN streaks USING (store_id)
GROUP BY ALL
"""

STORE_SALES_TREND_SQL = f"""
WITH {_DENSE_STORE_DAYS}
SELECT store_id, CAST(count(*) AS INTEGER) AS day_count, avg(trx) AS mean_trx,
       regr_slope(trx, trx_date - DATE '2023-02-01') AS slope,
       CASE WHEN min(trx) < max(trx)
            THEN pow(corr(trx, trx_date - DATE '2023-02-01'), 2) END AS r_squared
FROM since_first_sale
GROUP BY store_id
HAVING count(*) >= 28
"""

_SAME_WEEKDAY_LAGS = ", ".join(
    f"CAST(lag(trx, {7 * week}) OVER in_order AS DOUBLE)" for week in range(1, 9)
)
SALES_ANOMALIES_SQL = f"""
WITH {_DENSE_STORE_DAYS},
compared AS (
    SELECT *, [{_SAME_WEEKDAY_LAGS}] AS earlier
    FROM every_day
    WINDOW in_order AS (PARTITION BY store_id ORDER BY trx_date)
    QUALIFY trx_date >= DATE '2023-03-29'
),
usual AS (SELECT *, list_median(earlier) AS usual_trx FROM compared)
SELECT store_id, trx_date, trx AS trx_count, usual_trx,
       list_median([abs(total - usual_trx) FOR total IN earlier]) AS spread,
       CASE WHEN trx > usual_trx THEN 'spike' ELSE 'drop' END AS direction
FROM usual
WHERE usual_trx > 8 AND abs(trx - usual_trx) > greatest(6 * spread, usual_trx / 2)
"""

SALES_CONCENTRATION_SQL = f"""
WITH {STORE_DAYS},
ranked AS (
    SELECT *, count(*) OVER whole AS n, sum(total) OVER whole AS month_total,
           row_number() OVER (PARTITION BY trx_month ORDER BY total, store_id) AS i,
           sum(total) OVER (PARTITION BY trx_month ORDER BY total DESC, store_id) AS from_top
    FROM (SELECT {format_month_sql("trx_date")} AS trx_month, store_id, sum(trx) AS total
          FROM store_days GROUP BY ALL HAVING sum(trx) > 0)
    WINDOW whole AS (PARTITION BY trx_month)
)
SELECT trx_month, n AS store_count, CAST(month_total AS BIGINT) AS trx,
       sum(total) FILTER (i > n - (n + 99) // 100) / month_total AS top_percent_share,
       count(*) FILTER (5 * from_top < 4 * month_total) + 1 AS stores_for_80,
       sum((2 * i - n - 1) * total) / (n * month_total) AS gini
FROM ranked
GROUP BY trx_month, n, month_total
"""

ACTIVITY_MIX_PROJECTION_SQL = f"""
WITH RECURSIVE {_DENSE_STORE_DAYS},
sundays AS (
    SELECT store_id, trx_date,
           CASE WHEN count(*) FILTER (trx > 8) OVER eight_days >= 5 THEN 'active'
                WHEN max(trx) OVER eight_days > 0 THEN 'low'
                ELSE 'silent' END AS state
    FROM every_day
    WINDOW eight_days AS (PARTITION BY store_id ORDER BY trx_date ROWS 7 PRECEDING)
    QUALIFY trx_date >= DATE '2023-02-12' AND dayname(trx_date) = 'Sunday'
),
followed AS MATERIALIZED (
    SELECT state, lead(state) OVER in_order AS next_state
    FROM sundays
    WINDOW in_order AS (PARTITION BY store_id ORDER BY trx_date)
    QUALIFY bool_or(state <> 'silent') OVER in_order
),
names AS (SELECT unnest(['active', 'low', 'silent']) AS name),
chances AS MATERIALIZED (
    SELECT a.name AS source, b.name AS target,
           coalesce(avg(CAST(next_state = b.name AS DOUBLE)),
                    CAST(a.name = b.name AS DOUBLE)) AS chance
    FROM names a CROSS JOIN names b LEFT JOIN followed ON state = a.name
    GROUP BY a.name, b.name
),
projected AS (
    SELECT 0 AS weeks_ahead, name AS state, CAST(count(followed.state) AS DOUBLE) AS expected_stores
    FROM names LEFT JOIN followed ON followed.state = name AND next_state IS NULL
    GROUP BY name
    UNION ALL
    SELECT weeks_ahead + 1, target, sum(expected_stores * chance)
    FROM projected JOIN chances ON state = source
    WHERE weeks_ahead < 26
    GROUP BY weeks_ahead, target
)
SELECT * FROM projected
"""

# The day factors have no closed form, so the tests check their fit to these per-store daily totals.
SELLING_CELLS_SQL = f"""
WITH {STORE_DAYS}
SELECT list(trx_date ORDER BY trx_date) AS dates, list(trx ORDER BY trx_date) AS totals
FROM store_days
WHERE trx > 0 AND trx_date BETWEEN DATE '2023-02-01' AND DATE '2024-01-28'
GROUP BY store_id
"""
