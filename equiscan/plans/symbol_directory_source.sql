SELECT listing_file, regexp_replace(symbol, '^\s+|\s+$', '', 'g') AS symbol,
       regexp_replace(security_name, '^\s+|\s+$', '', 'g') AS security_name, etf, test_issue
FROM security_listings
WHERE NOT starts_with(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), 'File Creation Time')
