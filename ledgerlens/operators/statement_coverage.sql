WITH periods AS (
  SELECT account_id, statement_id, min(txn_date)::DATE AS s, max(txn_date)::DATE AS e
  FROM raw_transactions GROUP BY ALL
), covered AS (
  SELECT DISTINCT account_id,
         unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH))::DATE AS m
  FROM periods
), pairs AS (
  SELECT account_id, m, lead(m) OVER (PARTITION BY account_id ORDER BY m) AS n FROM covered
)
SELECT g.account_id, (m + INTERVAL 1 MONTH)::DATE AS first_missing_month,
       (n - INTERVAL 1 MONTH)::DATE AS last_missing_month, datediff('month', m, n) - 1 AS missing_months,
       max(e) FILTER (e < n) AS previous_period_end, min(s) FILTER (s >= n) AS next_period_start
FROM pairs g JOIN periods p ON p.account_id IS NOT DISTINCT FROM g.account_id
WHERE n > m + INTERVAL 1 MONTH
GROUP BY g.account_id, m, n
