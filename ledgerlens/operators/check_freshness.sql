-- Latest load and whether it is more than two days before 2026-01-10 00:00 UTC.
SELECT max(_loaded_at) AS latest_loaded_at,
       CASE WHEN max(_loaded_at) < TIMESTAMPTZ '2026-01-10 00:00:00+00' - INTERVAL 2 DAY
            THEN 'warn' ELSE 'pass' END AS status
FROM raw_transactions
