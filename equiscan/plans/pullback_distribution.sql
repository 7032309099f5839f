-- uses: pullback, sectors
SELECT ticker_sector, pullback_category, count(*) AS stocks, avg(dip_pct) AS avg_dip_pct
FROM pullback JOIN sectors USING (stock_id)
WHERE price_date = DATE '2026-04-20'
GROUP BY ticker_sector, pullback_category
