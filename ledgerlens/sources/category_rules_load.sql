-- Normalised keyword rules in application order.
SELECT row_number() OVER (ORDER BY priority ASC NULLS LAST, line_no) AS rule_rank,
       line_no, priority, category, lower(keyword) AS keyword,
       coalesce(lower(trim(requires_credit)) = 'true', false) AS requires_credit
FROM category_rules
