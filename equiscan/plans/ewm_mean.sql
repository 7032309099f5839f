-- uses: price_series
-- Exponentially weighted mean of the close with normalised weights, r = 13/14,
-- NULL until 14 closes have been seen.
SELECT stock_id, price_date,
       CASE WHEN count(price_close) OVER w >= 14
            THEN sum(price_close * pow(14.0 / 13.0, i)) OVER w
                 / sum(CASE WHEN price_close IS NOT NULL THEN pow(14.0 / 13.0, i) END) OVER w
       END AS ewm_close
FROM price_series
WINDOW w AS (PARTITION BY stock_id ORDER BY price_date ROWS UNBOUNDED PRECEDING)
