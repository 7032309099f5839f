-- uses: landed_bars
SELECT batch_id, raw_ticker AS ticker, price_date, reason FROM (
    SELECT *, CASE
        WHEN ticker NOT IN (SELECT ticker FROM stock_master) THEN 'unknown_ticker'
        WHEN price_date < DATE '2023-01-01' THEN 'before_start'
        WHEN price_date > DATE '2026-04-20' THEN 'after_as_of'
        WHEN price_close IS NULL AND price_high IS NULL AND price_low IS NULL THEN 'no_prices'
        WHEN price_high < price_low THEN 'high_below_low'
        WHEN price_close < price_low OR price_close > price_high THEN 'close_outside_range'
        WHEN price_open <= 0 OR price_high <= 0 OR price_low <= 0 OR price_close <= 0
            THEN 'non_positive'
        END AS reason
    FROM landed_bars)
WHERE reason IS NOT NULL
