"""DuckDB reference queries for the store groupings, used for expected results in tests."""

from tillwatch.plans.core.definitions import STARTS, STORE_DAYS

MERCHANT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {STARTS},
held AS (
    SELECT store_id, 'name' AS kind, url_id AS value FROM stores
    UNION SELECT store_id, 'name', url_id FROM roster
    UNION SELECT store_id, 'account', billing_no FROM payments
),
links AS MATERIALIZED (
    SELECT DISTINCT a.store_id, b.store_id AS other_id
    FROM held a JOIN held b USING (kind, value)
    WHERE value NOT IN ('', '-') AND a.store_id <> b.store_id
),
reached AS (
    SELECT store_id, store_id AS origin FROM held WHERE store_id IS NOT NULL
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (store_id) WHERE origin < other_id
)
SELECT store_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       min(start) OVER (PARTITION BY group_id) AS group_first_paid_on
FROM (SELECT store_id, min(origin) AS group_id FROM reached GROUP BY store_id)
LEFT JOIN starts USING (store_id)
"""

CHAIN_ROLLUP_SQL = f"""
WITH RECURSIVE {STORE_DAYS},
traced AS (
    SELECT store_id, store_id AS head_store_id, 0 AS depth
    FROM stores
    WHERE (parent_store_id IN (SELECT store_id FROM stores)) IS NOT TRUE
    UNION ALL
    SELECT stores.store_id, head_store_id, depth + 1
    FROM stores JOIN traced ON parent_store_id = traced.store_id
),
branches AS (
    SELECT store_id, head_store_id, depth,
           (SELECT CAST(coalesce(sum(trx), 0) AS BIGINT) FROM store_days d
            WHERE d.store_id = stores.store_id
              AND trx_date BETWEEN DATE '2024-01-21' AND DATE '2024-01-28') AS own_trx
    FROM stores LEFT JOIN traced USING (store_id)
)
SELECT branches.*, chain_stores, chain_trx
FROM branches
LEFT JOIN (SELECT head_store_id, count(*) AS chain_stores, CAST(sum(own_trx) AS BIGINT) AS chain_trx
           FROM branches GROUP BY ALL) USING (head_store_id)
"""
