-- One row per calendar day from the first to the last transaction date.
WITH bounds AS (SELECT min(txn_date) AS lo, max(txn_date) AS hi FROM raw_transactions),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM bounds)
SELECT date_key,
       CAST(year(date_key) AS INTEGER) AS year,
       CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(month(date_key) AS INTEGER) AS month,
       strftime(date_key, '%B') AS month_name,
       CAST(date_trunc('month', date_key) AS DATE) AS month_start,
       CAST(day(date_key) AS INTEGER) AS day_of_month,
       strftime(date_key, '%A') AS day_name,
       CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week,
       dayofweek(date_key) IN (0, 6) AS is_weekend
FROM days
