-- uses: stock_screen
SELECT ticker, rsi, rsi_level, net_margin, dip_pct,
       CASE WHEN dip_pct IS NULL THEN 'Unknown'
            WHEN dip_pct > -10 THEN 'Near High'
            WHEN dip_pct > -20 THEN 'Pullback'
            WHEN dip_pct > -40 THEN 'Correction'
            ELSE 'Deep Pullback' END AS pullback_category,
       screen_rank
FROM stock_screen
WHERE rsi IS NOT NULL AND rsi <= 30 AND dip_pct <= -20
