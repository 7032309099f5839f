SELECT DISTINCT regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol
FROM security_listings
WHERE length(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) > 0
  AND NOT starts_with(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), 'File Creation Time')
  AND NOT regexp_matches(symbol, '[.$-]')
