-- uses: screen_forward_returns
-- Per RSI band of the pick and horizon: candidates with a known forward
-- return, their mean return and the share with a positive return.
WITH long AS (
    SELECT rsi_level, 5 AS horizon_days, return_5d AS ret FROM screen_forward_returns
    UNION ALL
    SELECT rsi_level, 20, return_20d FROM screen_forward_returns
    UNION ALL
    SELECT rsi_level, 60, return_60d FROM screen_forward_returns
)
SELECT rsi_level, horizon_days, count(*) AS candidates, avg(ret) AS avg_return,
       avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM long
WHERE ret IS NOT NULL
GROUP BY rsi_level, horizon_days
