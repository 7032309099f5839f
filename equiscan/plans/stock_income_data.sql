-- uses: statement_columns
-- Stored income rows: the smallest source_seq per (stock_id, period_type,
-- period_end), amounts rounded to cents; the id is that source_seq.
SELECT source_seq AS id, stock_id, period_type, period_end,
       CAST(round(revenue, 2) AS DECIMAL(20, 2)) AS revenue,
       CAST(round(net_income, 2) AS DECIMAL(20, 2)) AS net_income
FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, period_type, period_end
                                   ORDER BY source_seq) AS rn
      FROM statement_columns)
WHERE rn = 1
