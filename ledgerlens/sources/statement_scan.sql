-- Statement PDFs of the listing, with the statement id from the file name.
SELECT left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4) AS statement_id,
       path, modification_time, length
FROM statement_files
WHERE lower(path) LIKE '%.pdf'
