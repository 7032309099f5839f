-- uses: price_series
-- Per bar: delta, decayed gain and absolute sums (r = 13/14), delta count and
-- the 252-bar high, all unrounded.  G_i = r^i * sum_k r^-k * gain_k.
WITH d AS (
    SELECT *, price_close - lag(price_close) OVER (PARTITION BY stock_id ORDER BY price_date) AS delta
    FROM price_series
),
s AS (
    SELECT *,
           sum(CASE WHEN delta > 0 THEN delta ELSE 0 END * pow(14.0 / 13.0, i)) OVER w AS g_scaled,
           sum(abs(delta) * pow(14.0 / 13.0, i)) OVER w AS a_scaled,
           count(delta) OVER w AS deltas,
           max(price_high) OVER (PARTITION BY stock_id ORDER BY price_date
                                 ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS high_252
    FROM d
    WINDOW w AS (PARTITION BY stock_id ORDER BY price_date ROWS UNBOUNDED PRECEDING)
)
SELECT *, pow(13.0 / 14.0, i) * coalesce(g_scaled, 0) AS gain_sum,
       pow(13.0 / 14.0, i) * coalesce(a_scaled, 0) AS abs_sum,
       CASE WHEN deltas >= 14 AND a_scaled > 0 THEN 100 * g_scaled / a_scaled END AS rsi
FROM s
