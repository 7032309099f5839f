-- uses: fetch_latest
SELECT feed, coalesce(status, 'stopped') AS state, count(*) AS tickers
FROM fetch_latest GROUP BY feed, coalesce(status, 'stopped')
