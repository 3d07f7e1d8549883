"""DuckDB reference queries for the published tables and their variants, used by the tests."""

from tillwatch.plans.core.definitions import (
    INVOICES,
    LATEST_PERIOD_ROSTER_SQL,
    MERCHANTS,
    RUN_DATE,
    activity_matrix_sql,
    daily_rows,
    days,
    normalize_text_sql,
    format_month_sql,
    prepared_roster_sql,
    round_two_decimals_sql,
    parse_date_sql,
    validate_month_sql,
)
from tillwatch.plans.reports.cohorts import COUNTS, PERCENTAGES
from tillwatch.plans.reports.export import DAILY_HEADERS, REPORT_HEADERS
from tillwatch.plans.reports.summary import summary_columns
from tillwatch.settings import DEFAULT_SETTINGS
from tillwatch.sources.schemas import ROSTER_HEADERS


def roster_entries_sql(roster: str = "roster", extra_columns: str = "") -> str:
    return f"""
    SELECT *,
           CASE WHEN product_count > 5 THEN 'Active' ELSE 'Non active' END AS status_product,
           CASE WHEN store_id IS NULL THEN 'no' ELSE 'yes' END AS store_id_exists
    FROM ({prepared_roster_sql(roster, extra_columns)})
    WHERE url_id IS NOT NULL"""


def summary_rows(
    roster: str = "roster",
    sales: str = "sales_daily",
    run_date: str = RUN_DATE,
    summed: bool = False,
) -> str:
    matrix = activity_matrix_sql(daily_rows(roster, sales, run_date, summed))
    return (
        f"SELECT * FROM ({matrix}) JOIN ({roster_entries_sql(roster)}) USING (url_id)"
    )


def _cohort_counts_sql(
    summary_sql: str, corrected: bool = False, scope: str = ""
) -> str:
    """Return SQL that aggregates summary rows by their ``data_collection_date`` and cohort."""

    def count_distinct(key: str, condition: str) -> str:
        if corrected:
            return f"count(DISTINCT url_id) FILTER ({condition})"
        return f"CASE WHEN bool_or({condition}) THEN count(DISTINCT {key}) FILTER ({condition}) END"

    by_support = "onboard_month IS NOT NULL"
    self_onboarded = "status_product = 'Active' AND onboard_month IS NULL"
    if corrected:
        onboarded = count_distinct("url_id", f"{by_support} OR {self_onboarded}")
    else:
        onboarded = f"{count_distinct('url_id', by_support)} + {count_distinct('url_id', self_onboarded)}"
    return f"""
    SELECT {scope} data_collection_date, acc_date,
           count(DISTINCT url_id) AS store_acq,
           {onboarded} AS total_onboard,
           {count_distinct("url_id", by_support)} AS total_onboard_by_support,
           {count_distinct("url_id", "onboard_month = acc_date")} AS regular_onboard,
           {count_distinct("store_id", "onboard_month > acc_date")} AS late_onboard,
           {count_distinct("url_id", self_onboarded)} AS self_onboard,
           store_acq - total_onboard AS no_onboard_req,
           {count_distinct("store_id", "status = 'Active'")} AS active_merchant,
           {count_distinct("store_id", "status = 'Non active'")} AS non_active_merchant,
           {count_distinct("url_id", "status_product = 'Active'")} AS active_by_product,
           {count_distinct("url_id", "status_product = 'Non active'")} AS non_active_by_product,
           {count_distinct("store_id", "store_id IS NULL")} AS merchant_not_found,
           {round_two_decimals_sql("total_onboard_by_support / store_acq * 100")} AS pct_onboard_acq,
           {round_two_decimals_sql("active_merchant / store_acq * 100")} AS pct_cohort_merchant
    FROM ({summary_sql})
    WHERE acc_date IS NOT NULL
    GROUP BY {scope} data_collection_date, acc_date"""


def cohort_report_sql(
    roster: str = "roster",
    sales: str = "sales_daily",
    run_date: str = RUN_DATE,
    corrected: bool = False,
) -> str:
    summary = summary_rows(roster, sales, run_date, corrected)
    return _cohort_counts_sql(
        f"SELECT *, DATE '{run_date}' AS data_collection_date FROM ({summary})",
        corrected,
    )


def _snapshot_sizes_sql(roster: str) -> str:
    return f"""
    (SELECT count(*) FROM ({daily_rows(roster)})) AS daily_rows,
    (SELECT count(url_id) FROM {roster}) AS summary_rows"""


def _format_text_sql(column: str) -> str:
    has_decimals = column in (*PERCENTAGES, "avg_trx")
    return f"printf('%.2f', {column})" if has_decimals else f"CAST({column} AS VARCHAR)"


def _sorted_cells_sql(
    sheet: str, source_sql: str, columns: list[str], headers: dict[str, str]
) -> str:
    return f"""
    SELECT '{sheet}' AS sheet, row_no, unnest({list(range(1, len(columns) + 1))}) AS column_no,
           unnest({[headers.get(name, name) for name in columns]}) AS header,
           unnest([{", ".join(f"coalesce({_format_text_sql(name)}, '')" for name in columns)}]) AS cell
    FROM (SELECT *, row_number() OVER (ORDER BY {" NULLS FIRST, ".join(columns)} NULLS FIRST) row_no
          FROM ({source_sql}))"""


def _sales_loaded_before_sql(cutoff: str) -> str:
    return f"(SELECT * FROM sales_daily WHERE loaded_at < TIMESTAMP '{cutoff}')"


DAILY_ACTIVITY_SQL = daily_rows()
DAILY_ACTIVITY_CORRECTED_SQL = daily_rows(summed=True)
MERCHANT_SUMMARY_SQL = summary_rows()
MERCHANT_SUMMARY_CORRECTED_SQL = summary_rows(summed=True)
COHORT_REPORT_SQL = cohort_report_sql()
COHORT_REPORT_CORRECTED_SQL = cohort_report_sql(corrected=True)

PUBLISH_COHORT_REPORTS_SQL = (
    f"SELECT *, {_snapshot_sizes_sql('roster')} FROM ({COHORT_REPORT_SQL})"
)

PUBLISH_LATEST_PERIOD_REPORTS_SQL = f"""
WITH latest AS ({LATEST_PERIOD_ROSTER_SQL})
SELECT *, (SELECT max(period) FROM roster) AS period, {_snapshot_sizes_sql("latest")}
FROM ({cohort_report_sql("latest")})
"""

REPORT_HISTORY_APPEND_SQL = f"""
{cohort_report_sql(sales=_sales_loaded_before_sql("2024-01-28 00:00:00"), run_date="2024-01-27")}
UNION ALL {cohort_report_sql(sales=_sales_loaded_before_sql("2024-01-28 12:00:00"))}
UNION ALL {cohort_report_sql(sales=_sales_loaded_before_sql("2024-01-29 00:00:00"))}
"""

PUBLISH_RESTART_AFTER_STOP_SQL = f"""
SELECT *, DATE '2024-01-21' AS snapshot_from, DATE '2024-01-28' AS snapshot_to
FROM ({cohort_report_sql(run_date="2024-01-27")} UNION ALL {COHORT_REPORT_SQL})
"""

ACQUISITION_EXTRACT_SQL = f"""
WITH {INVOICES}
SELECT '2024-01' AS period, invoice_no, billing_no, store_id, data_channel, stores.url_id,
       {format_month_sql("paid_on")} AS payment_date, note,
       CAST(expire_date AS VARCHAR) AS expire_date,
       CAST(activated_date AS VARCHAR) AS activated_date,
       product_count, onboard_date
FROM invoices LEFT JOIN stores USING (store_id)
WHERE payment_no = 1 AND paid_on BETWEEN DATE '2023-10-31' AND DATE '2024-01-31'
"""

ACQUISITION_TO_COHORT_REPORT_SQL = f"""
WITH extracted AS ({ACQUISITION_EXTRACT_SQL})
{cohort_report_sql("extracted", run_date="2024-01-31")}
"""

REPORT_HISTORY_BACKFILL_SQL = f"""
WITH {MERCHANTS},
flags AS (
    SELECT merchants.url_id, day, count(*) FILTER (coalesce(trx_count, 0) <= 8) AS low
    FROM merchants CROSS JOIN {days("2023-02-01")}
    LEFT JOIN merchant_rows ON merchant_rows.url_id = merchants.url_id AND trx_date = day
    GROUP BY ALL
),
statuses AS (
    SELECT url_id, day AS data_collection_date,
           CASE WHEN sum(low) OVER (PARTITION BY url_id ORDER BY day ROWS 7 PRECEDING) >= 4
                THEN 'Non active' ELSE 'Active' END AS status
    FROM flags
    QUALIFY day >= DATE '2023-02-08'
)
{_cohort_counts_sql(f"SELECT * FROM ({roster_entries_sql()}) JOIN statuses USING (url_id)")}
"""

COHORT_REPORT_BY_PERIOD_SQL = f"""
WITH period_rows AS (
    SELECT period, url_id, trx_date, trx_count
    FROM sales_daily
    JOIN stores USING (store_id)
    JOIN (SELECT DISTINCT period, store_id FROM roster) USING (store_id)
    WHERE is_paid = 1
),
statuses AS (
    SELECT period, url_id, DATE '2024-01-28' AS data_collection_date,
           CASE WHEN count(*) FILTER (coalesce(trx_count, 0) <= 8) >= 4
                THEN 'Non active' ELSE 'Active' END AS status
    FROM (SELECT DISTINCT period, url_id, day AS trx_date FROM roster, {days("2024-01-21")})
    LEFT JOIN period_rows USING (period, url_id, trx_date)
    GROUP BY period, url_id
)
{_cohort_counts_sql(f"FROM ({roster_entries_sql()}) JOIN statuses USING (period, url_id)", scope="period,")}
"""

_COMPARED_COUNTS = " UNION ALL ".join(f"""SELECT acc_date, '{name}' AS metric,
               classic.{name} AS original_value, corrected.{name} AS corrected_value
        FROM classic JOIN corrected USING (acc_date)""" for name in COUNTS)
REPORT_MODE_DIFFERENCES_SQL = f"""
WITH classic AS MATERIALIZED ({COHORT_REPORT_SQL}),
corrected AS MATERIALIZED ({COHORT_REPORT_CORRECTED_SQL})
SELECT *, corrected_value - original_value AS difference
FROM ({_COMPARED_COUNTS})
WHERE original_value IS DISTINCT FROM corrected_value
"""

COHORT_REPORT_REPAIRED_ROSTER_SQL = f"""
WITH identified AS (
    SELECT * REPLACE (
        coalesce(store_id, (SELECT CASE WHEN count(*) = 1 THEN min(stores.store_id) END
                            FROM stores
                            WHERE {normalize_text_sql("stores.url_id")} = {normalize_text_sql("roster.url_id")}))
            AS store_id,
        trim(payment_date, ' ') AS payment_date)
    FROM roster
),
repaired AS (
    SELECT identified.* REPLACE (
        coalesce(stores.url_id, identified.url_id) AS url_id,
        CASE WHEN regexp_full_match(payment_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN {format_month_sql("TRY_CAST(payment_date AS DATE)")}
             ELSE coalesce({validate_month_sql("payment_date")}, {format_month_sql(parse_date_sql("payment_date"))})
        END AS payment_date)
    FROM identified LEFT JOIN stores USING (store_id)
)
{cohort_report_sql("repaired", corrected=True)}
"""

_CELLS = " UNION ALL ".join(
    f"""SELECT row_no, {column_no} AS column_no, '{header}' AS header,
               coalesce({_format_text_sql(name)}, '') AS cell
        FROM numbered"""
    for column_no, (name, header) in enumerate(REPORT_HEADERS.items(), start=1)
)
REPORT_SHEET_EXPORT_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY acc_date) AS row_no FROM ({COHORT_REPORT_SQL})
)
{_CELLS}
"""

_DAILY_COLUMNS = ["url_id", "trx_date", "trx_count", "flag_low_sales"]
_SUMMARY_COLUMNS = summary_columns(DEFAULT_SETTINGS)
_SUMMARY_HEADERS = {
    **ROSTER_HEADERS,
    **{f"trx_202401{day}": f"2024-01-{day}" for day in range(21, 29)},
    "onboard_month": "On Board Date",
}
SNAPSHOT_SHEET_EXPORT_SQL = f"""
{_sorted_cells_sql("daily_activity", DAILY_ACTIVITY_SQL, _DAILY_COLUMNS, DAILY_HEADERS)}
UNION ALL
{_sorted_cells_sql("merchant_summary", MERCHANT_SUMMARY_SQL, _SUMMARY_COLUMNS, _SUMMARY_HEADERS)}
"""
