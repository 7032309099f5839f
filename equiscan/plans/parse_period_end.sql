-- uses: statement_items
SELECT DISTINCT period_text AS period_end, period_date,
       length(regexp_replace(period_text, '^\s+|\s+$', '', 'g')) > 10 AS has_time
FROM statement_items
