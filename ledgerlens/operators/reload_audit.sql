-- Loads, raw rows and rows kept by load de-duplication, per statement.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, txn_date, narration, debit, credit, balance
        ORDER BY _loaded_at, statement_id, seq) AS rn
    FROM raw_transactions
)
SELECT statement_id,
       count(DISTINCT _loaded_at) AS loads,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE rn = 1) AS kept_rows,
       count(*) - count(*) FILTER (WHERE rn = 1) AS dropped_rows,
       min(_loaded_at) AS first_loaded_at,
       max(_loaded_at) AS last_loaded_at
FROM ranked
GROUP BY statement_id
