-- uses: statement_items
SELECT m.stock_id, s.ticker, s.period_type, s.period_date AS period_end, s.line_item, s.value,
       s.source_seq, s.batch_id
FROM statement_items s JOIN stock_master m ON s.ticker = m.ticker
WHERE s.period_date IS NOT NULL
