-- uses: statement_items
-- One row per statement column with its revenue and net income.
SELECT source_seq, min(raw_ticker) AS ticker, min(period_type) AS period_type,
       min(period_text) AS period_end,
       max(CASE WHEN line_item = 'Total Revenue' THEN value END) AS revenue,
       max(CASE WHEN line_item = 'Net Income' THEN value END) AS net_income
FROM statement_items
GROUP BY source_seq
