-- uses: statement_items
-- First statement column per (ticker, period type, period end date).
WITH cols AS (
    SELECT source_seq, min(ticker) AS ticker, min(period_type) AS period_type,
           min(period_date) AS period_end,
           max(CASE WHEN line_item = 'Total Revenue' THEN value END) AS revenue,
           max(CASE WHEN line_item = 'Net Income' THEN value END) AS net_income
    FROM statement_items GROUP BY source_seq
)
SELECT ticker, period_type, period_end, source_seq, revenue, net_income
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, period_type, period_end
                                   ORDER BY source_seq) AS rn
      FROM cols WHERE period_end IS NOT NULL)
WHERE rn = 1
