-- First failed admission rule per listed file (NULL when admitted).
SELECT path,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS statement_id,
       length,
       reason IS NULL AS admitted,
       reason AS reject_reason
FROM (
    SELECT *,
           CASE WHEN lower(path) NOT LIKE '%.pdf' THEN 'not_pdf'
                WHEN length = 0 OR content IS NULL OR octet_length(content) = 0 THEN 'empty'
                WHEN length > 20 * 1048576 THEN 'too_large'
                WHEN substr(hex(content), 1, 10) <> '255044462D' THEN 'bad_header'
           END AS reason
    FROM statement_files
)
