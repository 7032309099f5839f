-- uses: stock_data
SELECT stock_id, price_date, rsi,
       CASE WHEN rsi BETWEEN 0 AND 20 THEN 'Extremely Oversold'
            WHEN rsi BETWEEN 20 AND 30 THEN 'Oversold'
            WHEN rsi BETWEEN 30 AND 70 THEN 'Neutral'
            WHEN rsi BETWEEN 70 AND 80 THEN 'Overbrought'
            WHEN rsi BETWEEN 80 AND 100 THEN 'Extremely Overbrought'
            ELSE 'Unknown' END AS rsi_level
FROM stock_data
