-- uses: stock_data
SELECT stock_id, price_date, price_high, prev_high
FROM (SELECT *, lag(week_52_high) OVER w AS prev_high, row_number() OVER w AS pos
      FROM stock_data WINDOW w AS (PARTITION BY stock_id ORDER BY price_date))
WHERE pos > 1 AND price_high IS NOT NULL AND price_high = week_52_high
  AND (prev_high IS NULL OR prev_high < week_52_high)
