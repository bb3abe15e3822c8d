-- Rejected uploads per UTC arrival day and reason.
SELECT CAST(timezone('UTC', modification_time) AS DATE) AS arrival_date, reason AS reject_reason,
       count(*) AS files, sum(length) AS bytes
FROM (
    SELECT *,
           CASE WHEN lower(path) NOT LIKE '%.pdf' THEN 'not_pdf'
                WHEN length = 0 OR content IS NULL OR octet_length(content) = 0 THEN 'empty'
                WHEN length > 20 * 1048576 THEN 'too_large'
                WHEN substr(hex(content), 1, 10) <> '255044462D' THEN 'bad_header'
           END AS reason
    FROM statement_files
)
WHERE reason IS NOT NULL
GROUP BY 1, 2
