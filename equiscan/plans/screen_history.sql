-- uses: screen_candidates
SELECT price_date, ticker, rsi, rsi_level, dip_pct,
       CAST(row_number() OVER (PARTITION BY price_date
                               ORDER BY rsi ASC NULLS FIRST, net_margin, ticker) AS INTEGER)
           AS screen_rank
FROM screen_candidates
