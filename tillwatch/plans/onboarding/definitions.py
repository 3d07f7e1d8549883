"""DuckDB reference queries for the onboarding analyses, used for expected results in tests."""

from tillwatch.plans.core.definitions import (
    SCORECARDS,
    STARTS,
    STORE_DAYS,
    days,
    prepared_roster_sql,
    parse_date_sql,
)

_ONBOARDED = f"""
onboarded AS (
    SELECT store_id, min({parse_date_sql("onboard_date")}) AS onboarded_on
    FROM roster
    WHERE store_id IS NOT NULL
    GROUP BY store_id
)"""

ONBOARDING_FUNNEL_BY_CHANNEL_SQL = f"""
SELECT ['cohort_channel', 'cohort', 'channel', 'all'][grouping(acc_date, channel) + 1]
           AS group_level,
       acc_date, channel,
       count(DISTINCT url_id) AS merchants,
       count(DISTINCT url_id) FILTER (store_id IS NOT NULL) AS with_store,
       count(DISTINCT url_id) FILTER (product_count > 5) AS stocked,
       count(DISTINCT url_id) FILTER (has_date) AS by_support,
       count(DISTINCT url_id) FILTER (product_count > 5 OR has_date) AS onboarded,
       onboarded / merchants AS onboarded_share
FROM (
    SELECT *, payment_date AS acc_date,
           coalesce(nullif(lower(trim(data_channel, ' ')), ''), 'unknown') AS channel,
           {parse_date_sql("onboard_date")} IS NOT NULL AS has_date
    FROM roster
    WHERE url_id IS NOT NULL AND payment_date IS NOT NULL
)
GROUP BY CUBE (acc_date, channel)
HAVING count(*) > 0
"""

ONBOARDING_BACKLOG_SQL = f"""
WITH {STARTS}, {_ONBOARDED},
queue AS (
    SELECT day, start,
           CASE WHEN onboarded_on < start THEN start ELSE onboarded_on END AS done,
           start <= day AND (done IS NULL OR done > day) AS is_waiting
    FROM {days("2023-02-01")} LEFT JOIN (onboarded JOIN starts USING (store_id)) ON true
)
SELECT day AS queue_date,
       count(*) FILTER (start = day) AS arrived,
       count(*) FILTER (done = day) AS completed,
       count(*) FILTER (is_waiting) AS waiting,
       count(*) FILTER (is_waiting AND day - start > 30) AS waiting_over_30,
       avg(day - start) FILTER (is_waiting) AS mean_wait_days
FROM queue
GROUP BY day
"""

ACTIVITY_BY_ONBOARDING_PATH_SQL = f"""
WITH {SCORECARDS},
paths AS (
    SELECT DISTINCT acc_date, url_id,
           CASE WHEN onboard_month < acc_date THEN 'early'
                WHEN onboard_month = acc_date THEN 'regular'
                WHEN onboard_month > acc_date THEN 'late'
                WHEN product_count > 5 THEN 'self'
                ELSE 'none' END AS onboard_path
    FROM ({prepared_roster_sql()})
    WHERE acc_date IS NOT NULL
)
SELECT acc_date, onboard_path, count(*) AS merchants,
       count(*) FILTER (status = 'Active') AS active_merchants,
       avg(window_trx / 8) AS mean_daily_trx
FROM paths JOIN scorecards USING (url_id)
WHERE day = DATE '2024-01-28'
GROUP BY ALL
"""

ONBOARDING_BEFORE_AFTER_SQL = f"""
WITH {STORE_DAYS}, {_ONBOARDED},
around AS (
    SELECT onboarded.store_id, onboarded_on, shift, coalesce(trx, 0) AS trx
    FROM onboarded CROSS JOIN (SELECT CAST(n AS INTEGER) AS shift FROM range(-14, 15) r(n))
    LEFT JOIN store_days ON store_days.store_id = onboarded.store_id
                        AND trx_date = onboarded_on + shift
    WHERE onboarded_on BETWEEN DATE '2023-02-15' AND DATE '2024-01-14'
)
SELECT store_id, onboarded_on,
       CAST(sum(trx) FILTER (shift < 0) AS BIGINT) AS before_trx,
       CAST(sum(trx) FILTER (shift > 0) AS BIGINT) AS after_trx,
       count(*) FILTER (shift < 0 AND trx <= 8) AS before_low_days,
       count(*) FILTER (shift > 0 AND trx <= 8) AS after_low_days,
       CASE WHEN before_trx > 0 THEN after_trx / before_trx END AS ratio
FROM around
GROUP BY store_id, onboarded_on
"""

ONBOARDING_TRIAL_EFFECT_SQL = """
WITH changes AS (
    SELECT arm,
           (SELECT CASE WHEN count(*) = 0 THEN 'unlisted'
                        WHEN max(product_count) > 5 THEN 'stocked'
                        ELSE 'unstocked' END
            FROM roster WHERE store_id = trial.store_id) AS kind,
           (trx_count - (SELECT coalesce(sum(trx_count), 0)
                         FROM sales_daily
                         WHERE store_id = trial.store_id AND is_paid = 1
                           AND trx_date BETWEEN DATE '2024-01-08' AND DATE '2024-02-04')
           ) / 28 AS gain
    FROM onboarding_trial trial
    WHERE arm IN ('onboarded', 'waiting') AND trx_count IS NOT NULL
)
SELECT coalesce(kind, 'all') AS segment,
       count(*) FILTER (arm = 'onboarded') AS onboarded_stores,
       count(*) FILTER (arm = 'waiting') AS waiting_stores,
       avg(gain) FILTER (arm = 'onboarded') - avg(gain) FILTER (arm = 'waiting') AS effect,
       sqrt(var_samp(gain) FILTER (arm = 'onboarded') / onboarded_stores
            + var_samp(gain) FILTER (arm = 'waiting') / waiting_stores) AS std_error
FROM changes
GROUP BY ROLLUP (kind)
"""
