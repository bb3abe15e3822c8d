-- Bank of each statement from the upper-cased text of its first two pages.
WITH pages AS (
    SELECT statement_id, page, coalesce(text, '') AS text,
           row_number() OVER (PARTITION BY statement_id ORDER BY page) AS r
    FROM page_text
), joined AS (
    SELECT statement_id, upper(string_agg(text, ' ' ORDER BY page)) AS t
    FROM pages WHERE r <= 2 GROUP BY statement_id
)
SELECT statement_id,
       CASE WHEN contains(t, 'HDFC BANK') OR contains(t, 'HDFC') THEN 'HDFC'
            WHEN contains(t, 'CITY UNION BANK') THEN 'CUB'
            WHEN contains(t, 'INDIAN OVERSEAS BANK') THEN 'IOB'
            WHEN contains(t, 'PUNJAB NATIONAL BANK') THEN 'PNB'
            WHEN contains(t, 'STATE BANK OF INDIA') THEN 'SBI'
            WHEN contains(t, 'DEBIT(RS)') OR contains(t, 'CREDIT(RS)') OR contains(t, 'DATE(VALUE') THEN 'IOB'
            WHEN contains(t, 'DR AMOUNT') OR contains(t, 'CR AMOUNT') OR contains(t, 'TXN NO.') THEN 'PNB'
            WHEN contains(t, '(CID:9)') OR contains(t, 'ACCOUNT STATEMENT FROM') THEN 'SBI'
            WHEN contains(t, 'CITY UNION') THEN 'CUB'
            ELSE 'UNKNOWN' END AS bank
FROM joined
