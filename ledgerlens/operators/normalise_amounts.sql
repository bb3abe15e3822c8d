-- Distinct amount cell texts of the ruled tables with their parsed non-negative amount.
WITH texts AS (
    SELECT DISTINCT t FROM (
        SELECT unnest([cells[6], cells[7], cells[8]]) AS t FROM statement_cells WHERE cells IS NOT NULL)
), parts AS (
    SELECT t, regexp_replace(coalesce(t, ''), '[^0-9.]', '', 'g') AS digits FROM texts
)
SELECT t AS text,
       CASE WHEN regexp_full_match(digits, '[0-9]*\.?[0-9]*') AND regexp_matches(digits, '[0-9]')
            THEN CAST(round(CAST(digits AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2))
            ELSE CAST(0 AS DECIMAL(18, 2)) END AS amount
FROM parts
