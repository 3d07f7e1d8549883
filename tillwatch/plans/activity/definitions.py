"""Reference DuckDB SQL for the activity analyses, used by the tests to verify results."""

from tillwatch.plans.core.definitions import SCORECARDS

_CURRENT_SCORECARDS = f"""{SCORECARDS},
today AS (SELECT * FROM members JOIN scorecards USING (url_id) WHERE day = DATE '2024-01-28')"""

ROLLING_ACTIVITY_STATUS_SQL = f"""
WITH {SCORECARDS}
SELECT url_id, day AS run_date, trx AS trx_count, window_trx, low_days AS no_active_day, status
FROM scorecards
"""

THRESHOLD_SENSITIVITY_SQL = f"""
WITH {SCORECARDS},
lows AS (
    SELECT url_id, CAST(n AS INTEGER) AS max_low, count(*) FILTER (trx <= n) AS low_days
    FROM merchant_days CROSS JOIN range(21) r(n)
    WHERE day >= DATE '2024-01-21'
    GROUP BY ALL
)
SELECT acc_date, max_low, CAST(n AS INTEGER) AS min_low_days, count(*) AS merchants,
       count(*) FILTER (low_days < n) AS active_merchants,
       count(*) FILTER (low_days < n) / count(*) AS active_share
FROM members JOIN lows USING (url_id) CROSS JOIN range(1, 9) r(n)
GROUP BY ALL
"""

SUPPORT_CALL_LIST_SQL = f"""
WITH {_CURRENT_SCORECARDS}
SELECT acc_date,
       CAST(row_number() OVER (PARTITION BY acc_date
                               ORDER BY earlier.window_trx - today.window_trx DESC, url_id)
            AS INTEGER) AS call_no,
       url_id, earlier.window_trx AS previous_trx, today.window_trx AS current_trx
FROM today JOIN scorecards earlier USING (url_id)
WHERE earlier.day = DATE '2024-01-20'
  AND today.status = 'Non active' AND today.window_trx < earlier.window_trx
QUALIFY call_no <= 10
"""

MERCHANT_COHORT_RANKING_SQL = f"""
WITH {_CURRENT_SCORECARDS}
SELECT acc_date, url_id, window_trx,
       rank() OVER (PARTITION BY acc_date ORDER BY window_trx DESC) AS cohort_rank,
       (rank() OVER (PARTITION BY acc_date ORDER BY window_trx) - 1)
           / count(*) OVER (PARTITION BY acc_date) AS share_below,
       median(CAST(window_trx AS DOUBLE)) OVER (PARTITION BY acc_date) AS cohort_median
FROM today
"""

MERCHANT_AUDIT_SAMPLE_SQL = f"""
WITH {_CURRENT_SCORECARDS}
SELECT acc_date, status,
       CAST(row_number() OVER (PARTITION BY acc_date, status
                               ORDER BY sha256('2024-01-28:' || url_id))
            AS INTEGER) AS draw_no,
       url_id,
       count(*) OVER (PARTITION BY acc_date, status) AS stratum_size,
       stratum_size / least(stratum_size, 10) AS weight
FROM today
QUALIFY draw_no <= 10
"""
