-- Earliest load of each transaction repeated across loads.
SELECT statement_id, seq, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, txn_date, narration, debit, credit, balance
        ORDER BY _loaded_at, statement_id, seq) AS rn
    FROM raw_transactions
)
WHERE rn = 1
