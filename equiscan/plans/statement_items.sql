-- Landed statement line items with the ticker trimmed and upper-cased, the
-- period end parsed from its first ten characters and NaN values as NULL.
SELECT batch_id, fetched_at, ticker AS raw_ticker,
       upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
       period_type, period_end AS period_text,
       TRY_CAST(CASE WHEN regexp_matches(substr(regexp_replace(period_end, '^\s+|\s+$', '', 'g'), 1, 10),
                                         '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     THEN substr(regexp_replace(period_end, '^\s+|\s+$', '', 'g'), 1, 10) END AS DATE)
           AS period_date,
       line_item,
       CASE WHEN lower(CAST(value AS VARCHAR)) NOT LIKE '%nan' THEN value END AS value,
       source_seq
FROM income_statements
