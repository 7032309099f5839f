-- Latest fetch attempt per (feed, normalised ticker): largest attempt, then
-- latest start; with the number of attempts.
SELECT feed, ticker, attempts, status, error_message FROM (
    SELECT feed, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, status,
           error_message,
           CAST(count(*) OVER (PARTITION BY feed, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')))
                AS INTEGER) AS attempts,
           row_number() OVER (PARTITION BY feed, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g'))
                              ORDER BY attempt DESC, started_at DESC) AS rn
    FROM fetch_log)
WHERE rn = 1
