-- Transaction id of every distinct id field set of the raw table.
SELECT account_id, txn_date, narration, debit, credit,
       md5(concat_ws('|', coalesce(account_id, ''), coalesce(strftime(txn_date, '%Y-%m-%d'), ''),
                     coalesce(narration, ''),
                     coalesce(CAST(CAST(debit AS DECIMAL(18, 2)) AS VARCHAR), ''),
                     coalesce(CAST(CAST(credit AS DECIMAL(18, 2)) AS VARCHAR), ''))) AS transaction_id
FROM (SELECT DISTINCT account_id, txn_date, narration, debit, credit FROM raw_transactions)
