-- uses: stock_data
-- Runs of consecutive banded bars (RSI not NULL) of one stock in the same RSI
-- band, with the band before the run, its first and last day, its length and
-- whether it is the stock's current run.
WITH banded AS (
    SELECT stock_id, price_date,
           CASE WHEN rsi BETWEEN 0 AND 20 THEN 'Extremely Oversold'
                WHEN rsi BETWEEN 20 AND 30 THEN 'Oversold'
                WHEN rsi BETWEEN 30 AND 70 THEN 'Neutral'
                WHEN rsi BETWEEN 70 AND 80 THEN 'Overbrought'
                WHEN rsi BETWEEN 80 AND 100 THEN 'Extremely Overbrought'
                ELSE 'Unknown' END AS rsi_level
    FROM stock_data
    WHERE rsi IS NOT NULL
), marked AS (
    SELECT *,
           lag(rsi_level) OVER (PARTITION BY stock_id ORDER BY price_date) AS previous_level,
           row_number() OVER (PARTITION BY stock_id ORDER BY price_date DESC) = 1 AS is_last
    FROM banded
), runs AS (
    SELECT *,
           sum(CASE WHEN previous_level IS NULL OR previous_level <> rsi_level THEN 1 ELSE 0 END)
               OVER (PARTITION BY stock_id ORDER BY price_date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
), started AS (
    SELECT *, min(price_date) OVER (PARTITION BY stock_id, run) AS run_start
    FROM runs
), spells AS (
    SELECT stock_id, run,
           min(rsi_level) AS rsi_level,
           max(CASE WHEN price_date = run_start THEN previous_level END) AS previous_level,
           min(price_date) AS entered_on,
           max(price_date) AS last_on,
           CAST(count(*) AS INTEGER) AS trading_days,
           bool_or(is_last) AS still_in_band
    FROM started
    GROUP BY stock_id, run
)
SELECT s.stock_id, m.ticker, s.rsi_level, s.previous_level, s.entered_on, s.last_on,
       s.trading_days, s.still_in_band
FROM spells s
JOIN stock_master m ON m.stock_id = s.stock_id
