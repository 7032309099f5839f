-- uses: fetch_latest
SELECT feed, ticker, attempts, error_message FROM fetch_latest WHERE status = 'failed'
