WITH loads AS (
  SELECT * FROM raw_transactions
  QUALIFY _loaded_at = min(_loaded_at) OVER (PARTITION BY statement_id)
), kept AS (
  SELECT * FROM loads
  QUALIFY row_number() OVER (
    PARTITION BY statement_id, txn_date, left(coalesce(narration, ''), 30), coalesce(debit, 0), coalesce(credit, 0)
    ORDER BY seq, coalesce(narration, ''), ref_no NULLS FIRST, value_date NULLS FIRST, balance NULLS FIRST,
             bank_name NULLS FIRST, account_id NULLS FIRST) = 1
), printed AS (
  SELECT DISTINCT account_id, txn_date, coalesce(narration, '') AS narration,
         coalesce(debit, 0)::DECIMAL(18,2) AS debit, coalesce(credit, 0)::DECIMAL(18,2) AS credit,
         balance::DECIMAL(18,2) AS balance
  FROM kept
)
SELECT account_id, date_trunc('month', txn_date)::DATE AS month, sum(credit)::DECIMAL(18,2) AS income,
       sum(debit)::DECIMAL(18,2) AS expense, (sum(credit) - sum(debit))::DECIMAL(18,2) AS net
FROM printed GROUP BY ALL
