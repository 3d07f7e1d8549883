"""DuckDB reference queries for testing each model's scored population and actual outcomes.

Each statement returns the corresponding query's result without the prediction column.
"""

from tillwatch.plans.core.definitions import (
    EXPIRIES,
    STARTS,
    STORE_DAYS,
    days,
    parse_date_sql,
)
from tillwatch.plans.models.segments import SHARE_COLUMNS


def _is_active_sql(store_id: str, day: str) -> str:
    return f"""(SELECT count(*) >= 5 FROM store_days d
                WHERE d.store_id = {store_id} AND trx > 8
                  AND trx_date BETWEEN {day} - 7 AND {day})"""


INACTIVITY_OUTCOMES_SQL = f"""
WITH {STORE_DAYS}
SELECT store_id, NOT {_is_active_sql("s.store_id", "DATE '2024-01-28'")} AS went_inactive
FROM (SELECT DISTINCT store_id FROM store_days) s
WHERE {_is_active_sql("s.store_id", "DATE '2023-12-31'")}
"""

ACTIVATION_OUTCOMES_SQL = f"""
WITH {STORE_DAYS}, {STARTS}
SELECT store_id, {_is_active_sql("starts.store_id", "start + 60")} AS active_day_60
FROM starts
WHERE start BETWEEN DATE '2023-09-01' AND DATE '2023-11-29'
"""

RENEWAL_OUTCOMES_SQL = f"""
WITH {EXPIRIES}
SELECT * FROM expiries WHERE expire_date BETWEEN DATE '2023-11-01' AND DATE '2023-12-29'
"""

COMING_WEEK_SQL = f"""
WITH {STORE_DAYS}
SELECT store_id, day AS trx_date,
       CAST(coalesce(sum(trx) FILTER (d.trx_date = day), 0) AS BIGINT) AS actual_trx,
       CAST(coalesce(sum(trx) FILTER (d.trx_date = day - 7), 0) AS BIGINT) AS last_week_trx
FROM store_days d CROSS JOIN {days("2024-01-29", "2024-02-04")}
GROUP BY store_id, day
HAVING bool_or(trx > 0 AND d.trx_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-28')
"""

_SHARES = ", ".join(
    f"coalesce(sum(trx) FILTER (isodow(trx_date) = {weekday}), 0) / sum(trx) AS {name}"
    for weekday, name in enumerate(SHARE_COLUMNS, start=1)
)
WEEKDAY_SHARES_SQL = f"""
WITH {STORE_DAYS}
SELECT store_id, {_SHARES}
FROM store_days
WHERE trx > 0 AND trx_date BETWEEN DATE '2023-02-01' AND DATE '2024-01-28'
GROUP BY store_id
HAVING count(*) >= 28
"""

WAITING_STORES_SQL = f"""
WITH {STARTS}
SELECT store_id, CAST(DATE '2024-01-29' - start AS INTEGER) AS days_waiting
FROM roster JOIN starts USING (store_id)
WHERE start <= DATE '2024-01-28'
GROUP BY store_id, start
HAVING count(*) FILTER ({parse_date_sql("onboard_date")} <= DATE '2024-01-28') = 0
"""
