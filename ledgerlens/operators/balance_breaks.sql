-- Rows whose printed balance does not follow from the statement's balance before it.
WITH first AS (SELECT statement_id, min(_loaded_at) AS _loaded_at FROM raw_transactions GROUP BY 1),
kept AS (
    SELECT DISTINCT statement_id, seq, txn_date, CAST(coalesce(debit, 0) AS DECIMAL(18,2)) AS debit,
        CAST(coalesce(credit, 0) AS DECIMAL(18,2)) AS credit, CAST(balance AS DECIMAL(18,2)) AS balance
    FROM raw_transactions JOIN first USING (statement_id, _loaded_at)),
moved AS (SELECT *, sum(credit - debit) OVER (PARTITION BY statement_id ORDER BY seq) AS moved FROM kept),
checked AS (
    SELECT *, lag(seq) OVER w AS previous_seq, lag(balance - moved) OVER w + moved AS expected
    FROM moved WHERE balance IS NOT NULL WINDOW w AS (PARTITION BY statement_id ORDER BY seq))
SELECT statement_id, seq, previous_seq, txn_date, CAST(expected AS DECIMAL(18,2)) AS expected_balance, balance,
    CAST(balance - expected AS DECIMAL(18,2)) AS difference
FROM checked WHERE previous_seq IS NOT NULL AND balance <> expected
