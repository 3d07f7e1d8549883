"""DuckDB reference queries for the core results, and SQL fragments shared with other modules.

Each reference query defines the expected output under the default settings. They favour clarity
over scalability and use full cross joins. The input tables must be registered as views under their
table names.
"""

from string import ascii_lowercase, ascii_uppercase

RUN_DATE = "2024-01-28"
ROSTER_COLUMNS = (
    "period, invoice_no, billing_no, store_id, data_channel, url_id, payment_date, note, "
    "expire_date, activated_date, product_count, onboard_date"
)
NOT_BLANK = " OR ".join(
    f"roster.{name} IS NOT NULL" for name in ROSTER_COLUMNS.split(", ")
)


def parse_date_sql(expr: str) -> str:
    """Return a SQL expression that strictly parses a day/month/year date, or null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              AND {expr} NOT LIKE '%/0000'
             THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) END"""


def validate_month_sql(expr: str) -> str:
    """Return a SQL expression that keeps valid yyyy-MM strings and maps other values to null."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN {expr} END"


def format_month_sql(expr: str) -> str:
    """Return a SQL expression that formats a date as yyyy-MM."""
    return f"left(CAST({expr} AS VARCHAR), 7)"


def normalize_text_sql(expr: str) -> str:
    """Return a SQL expression that trims spaces and lowercases ASCII letters."""
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def round_two_decimals_sql(expr: str) -> str:
    return f"round_even(CAST({expr} AS DOUBLE) * 100, 0) / 100"


def days(start_date: str, end_date: str = RUN_DATE, step_days: int = 1) -> str:
    """Return a date spine subquery with one ``day`` per step, inclusive of both bounds."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL {step_days} DAY)"
    return f"(SELECT CAST(moment AS DATE) AS day FROM {series} AS series(moment))"


STORE_DAYS = """
store_days AS (
    SELECT store_id, trx_date, CAST(sum(coalesce(trx_count, 0)) AS BIGINT) AS trx
    FROM sales_daily
    WHERE is_paid = 1 AND store_id IS NOT NULL AND trx_date IS NOT NULL
    GROUP BY ALL
)"""

STARTS = f"""
starts AS (
    SELECT store_id, min(paid_on) AS start, {format_month_sql("min(paid_on)")} AS cohort
    FROM payments
    WHERE store_id IS NOT NULL AND paid_on IS NOT NULL
    GROUP BY store_id
)"""

INVOICES = """
invoices AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY paid_on, invoice_no) AS payment_no
    FROM (SELECT DISTINCT * FROM payments WHERE store_id IS NOT NULL AND paid_on IS NOT NULL)
)"""

EXPIRIES = """
expiries AS (
    SELECT store_id, expire_date,
           EXISTS (SELECT 1 FROM payments p
                   WHERE p.store_id = e.store_id AND p.expire_date > e.expire_date
                     AND p.paid_on <= e.expire_date + 30) AS renewed
    FROM (SELECT DISTINCT store_id, max(expire_date) AS expire_date
          FROM payments
          WHERE store_id IS NOT NULL AND paid_on IS NOT NULL AND expire_date IS NOT NULL
          GROUP BY store_id, paid_on) e
)"""

MERCHANTS = """
merchants AS (SELECT DISTINCT url_id FROM roster WHERE url_id IS NOT NULL),
members AS (
    SELECT DISTINCT payment_date AS acc_date, url_id
    FROM roster
    WHERE url_id IS NOT NULL AND payment_date IS NOT NULL
),
merchant_rows AS (
    SELECT stores.url_id, store_id, trx_date, coalesce(trx_count, 0) AS trx_count, loaded_at
    FROM sales_daily JOIN stores USING (store_id)
    WHERE is_paid = 1
      AND store_id IN (SELECT store_id FROM roster)
      AND stores.url_id IN (SELECT url_id FROM merchants)
)"""

SCORECARDS = f"""{MERCHANTS},
merchant_days AS (
    SELECT merchants.url_id, day, CAST(coalesce(sum(trx_count), 0) AS BIGINT) AS trx
    FROM merchants CROSS JOIN {days("2023-02-01")}
    LEFT JOIN merchant_rows ON merchant_rows.url_id = merchants.url_id AND trx_date = day
    GROUP BY ALL
),
scorecards AS (
    SELECT url_id, day, trx,
           CAST(sum(trx) OVER eight_days AS BIGINT) AS window_trx,
           count(*) FILTER (trx <= 8) OVER eight_days AS low_days,
           CASE WHEN low_days >= 4 THEN 'Non active' ELSE 'Active' END AS status
    FROM merchant_days
    WINDOW eight_days AS (PARTITION BY url_id ORDER BY day ROWS 7 PRECEDING)
    QUALIFY day >= DATE '2023-02-08'
)"""

# Must follow the MERCHANTS CTEs in the WITH clause.
ACTIVE_AS_KNOWN = f"""
active_as_known AS (
    SELECT url_id, day
    FROM (SELECT url_id, day, trx_date
          FROM merchant_rows JOIN {days("2023-02-08")} ON trx_date BETWEEN day - 7 AND day
          WHERE CAST(loaded_at AS DATE) <= day
          GROUP BY ALL
          HAVING sum(trx_count) > 8)
    GROUP BY ALL
    HAVING count(*) >= 5
)"""


def daily_rows(
    roster_table: str = "roster",
    sales_table: str = "sales_daily",
    run_date: str = RUN_DATE,
    summed: bool = False,
) -> str:
    """Return SQL for the merchant-day table: a row per sales record, or per day if ``summed``."""
    trx_expr = "sum(trx_count)" if summed else "trx_count"
    return f"""
    SELECT *, CAST(trx_count <= 8 AS INTEGER) AS flag_low_sales
    FROM (
        SELECT url_id, trx_date, CAST(coalesce({trx_expr}, 0) AS BIGINT) AS trx_count
        FROM (SELECT DISTINCT url_id FROM {roster_table} WHERE url_id IS NOT NULL)
        CROSS JOIN (SELECT DATE '{run_date}' - CAST(back AS INTEGER) AS trx_date
                    FROM range(8) r(back))
        LEFT JOIN (
            SELECT url_id, trx_date, trx_count
            FROM {sales_table} JOIN stores USING (store_id)
            WHERE is_paid = 1 AND store_id IN (SELECT store_id FROM {roster_table})
        ) USING (url_id, trx_date)
        {"GROUP BY url_id, trx_date" if summed else ""}
    )"""


def activity_matrix_sql(daily_sql: str) -> str:
    """Return SQL that pivots a merchant-day table to a row per merchant over the default window."""
    day_columns = ", ".join(
        f"CAST(sum(trx_count) FILTER (trx_date = DATE '2024-01-{day}') AS BIGINT) "
        f"AS trx_202401{day}"
        for day in range(21, 29)
    )
    return f"""
    SELECT url_id, {day_columns},
           CAST(sum(flag_low_sales) AS BIGINT) AS no_active_day,
           {round_two_decimals_sql("CAST(sum(trx_count) AS DOUBLE) / count(*)")} AS avg_trx,
           CASE WHEN sum(flag_low_sales) >= 4 THEN 'Non active' ELSE 'Active' END AS status
    FROM ({daily_sql})
    GROUP BY url_id"""


def prepared_roster_sql(roster_table: str = "roster", extra_columns: str = "") -> str:
    select_list = extra_columns + ROSTER_COLUMNS.removesuffix(", onboard_date")
    return f"""
    SELECT {select_list}, {format_month_sql(parse_date_sql("onboard_date"))} AS onboard_month, payment_date AS acc_date
    FROM {roster_table} AS roster
    WHERE {NOT_BLANK}"""


PREPARED_ROSTER_SQL = prepared_roster_sql()

LATEST_PERIOD_ROSTER_SQL = f"""
SELECT {ROSTER_COLUMNS} FROM roster WHERE period = (SELECT max(period) FROM roster)
"""

ROSTER_PAID_SALES_SQL = """
SELECT stores.url_id, trx_date, trx_count
FROM sales_daily LEFT JOIN stores USING (store_id)
WHERE is_paid = 1
  AND trx_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-28'
  AND store_id IN (SELECT store_id FROM roster)
"""

MERCHANT_ACTIVITY_MATRIX_SQL = activity_matrix_sql(daily_rows())
