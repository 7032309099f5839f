-- uses: stock_data
-- Pullback from the 52-week high with its category (edges 10, 20, 40 percent).
WITH p AS (
    SELECT stock_id, price_date, price_close - week_52_high AS dip,
           CASE WHEN week_52_high <> 0
                THEN 100.0 * CAST(price_close - week_52_high AS DOUBLE) / CAST(week_52_high AS DOUBLE)
           END AS dip_pct
    FROM stock_data
)
SELECT stock_id, price_date, dip, dip_pct,
       CASE WHEN dip_pct IS NULL THEN 'Unknown'
            WHEN dip_pct > -10 THEN 'Near High'
            WHEN dip_pct > -20 THEN 'Pullback'
            WHEN dip_pct > -40 THEN 'Correction'
            ELSE 'Deep Pullback' END AS pullback_category
FROM p
