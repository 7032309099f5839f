-- uses: stock_data, stock_income_data, incomplete_stocks, sectors, read_income_statements
-- Stocks left after the purge with a bar on the as-of date, valued by the latest annual statement.
WITH latest AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY period_end DESC) AS rn
                FROM stock_income_data WHERE period_type = 'annual' AND period_end <= DATE '2026-04-20'),
items AS (SELECT source_seq, max(value) FILTER (WHERE line_item = 'Diluted EPS') AS eps,
                 max(value) FILTER (WHERE line_item = 'Diluted Average Shares') AS shares
          FROM read_income_statements GROUP BY source_seq),
valued AS (SELECT s.ticker, s.ticker_sector, b.price_close, l.period_end, i.eps, i.shares,
                  CASE WHEN i.eps > 0 THEN CAST(b.price_close AS DOUBLE) / i.eps END AS pe,
                  CASE WHEN i.shares > 0 THEN CAST(b.price_close AS DOUBLE) * i.shares END AS market_cap,
                  CASE WHEN l.revenue > 0 THEN CAST(l.revenue AS DOUBLE) END AS sales
           FROM stock_data b JOIN latest l ON l.stock_id = b.stock_id AND l.rn = 1
           JOIN sectors s ON s.stock_id = b.stock_id JOIN items i ON i.source_seq = l.id
           WHERE b.price_date = DATE '2026-04-20' AND b.stock_id NOT IN (SELECT stock_id FROM incomplete_stocks)),
medians AS (SELECT ticker_sector, median(pe) AS sector_pe FROM valued GROUP BY ticker_sector)
SELECT v.ticker, v.ticker_sector, v.price_close, v.period_end, v.eps, v.shares, v.pe, v.market_cap,
       v.market_cap / v.sales AS price_to_sales, m.sector_pe,
       CASE WHEN m.sector_pe <> 0 THEN v.pe / m.sector_pe END AS pe_to_sector,
       CAST(row_number() OVER (PARTITION BY v.ticker_sector ORDER BY v.pe NULLS LAST, v.ticker) AS INTEGER) AS value_rank
FROM valued v JOIN medians m ON m.ticker_sector IS NOT DISTINCT FROM v.ticker_sector
