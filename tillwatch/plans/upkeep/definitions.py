"""Reference DuckDB SQL that the tests use to verify the stored tables after each job."""

from tillwatch.plans.core.definitions import (
    MERCHANTS,
    NOT_BLANK,
    SCORECARDS,
    activity_matrix_sql,
    daily_rows,
    days,
)
from tillwatch.plans.reports.definitions import (
    ACQUISITION_EXTRACT_SQL,
    roster_entries_sql,
    cohort_report_sql,
)
from tillwatch.plans.upkeep.roster_merge import EDITABLE_COLUMNS
from tillwatch.sources.schemas import ROSTER, ROSTER_HEADERS


def _read_cell_sql(header: str) -> str:
    cell = f"sheet.cells[list_position(head.cells, '{header}')]"
    return f"CASE WHEN trim({cell}, ' ') <> '' THEN {cell} END"


def _parse_integer_sql(expr: str) -> str:
    return f"""
        CASE WHEN regexp_full_match(trim({expr}, ' '), '-?[0-9]{{1,18}}([.]0+)?')
             THEN CAST(split_part(trim({expr}, ' '), '.', 1) AS BIGINT) END"""


ROSTER_SHEET_INGEST_SQL = f"""
WITH picked AS (
    SELECT sheet.sheet_id, sheet.row_no,
           {_read_cell_sql("Periode")} AS period,
           {_read_cell_sql("store_id")} AS store_text,
           {_read_cell_sql("url_id")} AS url_id,
           {_read_cell_sql("Payment Date")} AS payment_date,
           {_read_cell_sql("Number of Product")} AS product_text,
           {_read_cell_sql("On Board Date")} AS onboard_date,
           list_has_all(head.cells, ['store_id', 'url_id', 'Payment Date', 'Number of Product',
                                     'On Board Date']) AS has_headers
    FROM roster_sheets sheet
    LEFT JOIN roster_sheets head ON head.sheet_id = sheet.sheet_id AND head.row_no = 1
    WHERE sheet.row_no <> 1 AND trim(array_to_string(sheet.cells, ''), ' ') <> ''
)
SELECT sheet_id, row_no, period, {_parse_integer_sql("store_text")} AS store_id, url_id, payment_date,
       {_parse_integer_sql("product_text")} AS product_count, onboard_date,
       CASE WHEN has_headers IS NOT TRUE THEN 'missing_header'
            WHEN url_id = 'url_id' THEN 'repeated_header'
            WHEN store_text IS NOT NULL AND store_id IS NULL
              OR product_text IS NOT NULL AND product_count IS NULL THEN 'bad_number'
            ELSE 'ok' END AS verdict
FROM picked
"""

_OTHER_CELLS = ", ".join(
    f"{_read_cell_sql(ROSTER_HEADERS[name])} AS {name}"
    for name in "invoice_no billing_no data_channel note expire_date activated_date".split()
)
PUBLISH_FROM_WORKSHEETS_SQL = f"""
WITH usable AS (
    SELECT judged.*, {_OTHER_CELLS}, {_read_cell_sql("Desk")} AS desk
    FROM ({ROSTER_SHEET_INGEST_SQL}) judged
    JOIN roster_sheets sheet USING (sheet_id, row_no)
    JOIN roster_sheets head ON head.sheet_id = sheet.sheet_id AND head.row_no = 1
    WHERE verdict = 'ok'
),
summary AS (
    FROM ({activity_matrix_sql(daily_rows("usable"))})
    JOIN ({roster_entries_sql("usable", "sheet_id, row_no, desk, ")}) USING (url_id)
)
SELECT sheet_id, row_no, * EXCLUDE (sheet_id, row_no, desk), desk FROM summary
"""

SALES_INCREMENTAL_LOAD_SQL = """
SELECT CASE WHEN loaded_at < TIMESTAMP '2024-01-22' THEN 1
            WHEN loaded_at < TIMESTAMP '2024-01-29' THEN 2
            ELSE 3 END AS load_no,
       coalesce(CAST(trx_date AS VARCHAR), 'none') AS trx_day,
       count(*) AS row_count,
       CAST(coalesce(sum(trx_count) FILTER (is_paid = 1), 0) AS BIGINT) AS paid_trx
FROM sales_daily
GROUP BY ALL
"""

SALES_CHANGES_MERGE_SQL = """
SELECT recap_id, store_id, trx_date, is_paid, trx_count, CAST(NULL AS BIGINT) AS change_id
FROM sales_daily
WHERE recap_id NOT IN (SELECT recap_id FROM sales_changes)
UNION ALL
SELECT recap_id, store_id, trx_date, is_paid, trx_count, change_id
FROM sales_changes
QUALIFY row_number() OVER (PARTITION BY recap_id ORDER BY change_id DESC) = 1 AND op <> 'D'
"""

_LATEST_EDIT_VALUES = ", ".join(
    f"last({name} ORDER BY edited_at, edit_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in EDITABLE_COLUMNS
)
_MERGED_COLUMNS = ", ".join(
    f"coalesce(winners.{name}, roster.{name}) AS {name}" for name in EDITABLE_COLUMNS
)
_ANY_COLUMN_CHANGED = " OR ".join(
    f"coalesce(winners.{name}, roster.{name}) IS DISTINCT FROM roster.{name}"
    for name in EDITABLE_COLUMNS
)
ROSTER_EDITS_UPSERT_SQL = f"""
WITH winners AS (
    SELECT url_id, {_LATEST_EDIT_VALUES} FROM roster_edits WHERE url_id IS NOT NULL GROUP BY url_id
)
SELECT roster.* REPLACE ({_MERGED_COLUMNS}),
       CASE WHEN {_ANY_COLUMN_CHANGED} THEN 'updated' ELSE 'kept' END AS merge_action
FROM roster LEFT JOIN winners ON winners.url_id = roster.url_id
WHERE {NOT_BLANK}
UNION ALL BY NAME
SELECT *, 'inserted' AS merge_action FROM winners ANTI JOIN roster USING (url_id)
"""


def _nightly_report_sql(run_date: str) -> str:
    """Return SQL that fully recomputes a nightly report from inputs and logs as of ``run_date``."""
    return f"""
    (WITH edits AS (FROM roster_edits WHERE CAST(edited_at AS DATE) <= DATE '{run_date}'),
     changes AS (FROM sales_changes WHERE CAST(changed_at AS DATE) <= DATE '{run_date}'),
     edited AS ({ROSTER_EDITS_UPSERT_SQL.replace("roster_edits", "edits")}),
     merged AS ({SALES_CHANGES_MERGE_SQL.replace("sales_changes", "changes")}),
     daily AS ({daily_rows("edited", "merged", run_date)})
     SELECT *, (SELECT count(*) FROM daily) AS daily_rows,
            (SELECT count(url_id) FROM edited) AS summary_rows,
            (SELECT CAST(sum(trx_count) AS BIGINT) FROM daily) AS daily_trx
     FROM ({cohort_report_sql("edited", "merged", run_date)}))"""


NIGHTLY_UPDATE_AND_PUBLISH_SQL = " UNION ALL ".join(
    map(_nightly_report_sql, ["2024-02-05", "2024-02-06", "2024-02-11"])
)

_COALESCED_COLUMNS_SQL = ", ".join(
    f"coalesce(roster.{name}, acquired.{name}) AS {name}" for name in ROSTER.names
)
_ANY_FILLED_CONDITION = " OR ".join(
    f"roster.{name} IS NULL AND acquired.{name} IS NOT NULL" for name in ROSTER.names
)
ROSTER_ACQUISITION_MERGE_SQL = f"""
WITH acquired AS ({ACQUISITION_EXTRACT_SQL})
SELECT {_COALESCED_COLUMNS_SQL}, CASE WHEN {_ANY_FILLED_CONDITION} THEN 'filled' ELSE 'kept' END AS merge_action
FROM roster LEFT JOIN acquired ON acquired.invoice_no = roster.invoice_no
WHERE {NOT_BLANK}
UNION ALL BY NAME
SELECT *, 'inserted' AS merge_action
FROM acquired
WHERE NOT EXISTS (SELECT 1 FROM roster WHERE roster.invoice_no = acquired.invoice_no)
  AND NOT EXISTS (SELECT 1 FROM roster WHERE roster.store_id = acquired.store_id)
"""

DAILY_ACTIVITY_REFRESH_SQL = f"""
WITH {MERCHANTS},
both_tables AS (
    SELECT merchants.url_id, day,
           CASE WHEN day < DATE '2024-01-28' THEN
               coalesce(sum(trx_count) FILTER (loaded_at < TIMESTAMP '2024-01-28'), 0)
           END AS old_trx,
           CASE WHEN day > DATE '2024-01-20' THEN
               coalesce(sum(trx_count) FILTER (loaded_at < TIMESTAMP '2024-01-29'), 0)
           END AS new_trx
    FROM merchants CROSS JOIN {days("2024-01-20")}
    LEFT JOIN merchant_rows ON merchant_rows.url_id = merchants.url_id AND trx_date = day
    GROUP BY merchants.url_id, day
)
SELECT url_id, day AS trx_date,
       CAST(old_trx AS BIGINT) AS old_trx, CAST(new_trx AS BIGINT) AS new_trx,
       CASE day WHEN DATE '2024-01-20' THEN 'expired'
                WHEN DATE '2024-01-28' THEN 'added'
                ELSE 'revised' END AS change_kind
FROM both_tables
WHERE old_trx IS DISTINCT FROM new_trx
"""

MERCHANT_STATUS_HISTORY_SQL = f"""
WITH {SCORECARDS},
switches AS (
    SELECT url_id, status, day
    FROM scorecards
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY url_id ORDER BY day)
)
SELECT url_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, status,
       day AS valid_from, lead(day) OVER in_order - 1 AS valid_to
FROM switches
WINDOW in_order AS (PARTITION BY url_id ORDER BY day)
"""
