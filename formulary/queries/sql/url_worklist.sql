-- uses: listing_rows
SELECT *
FROM (SELECT source, regexp_replace(url, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS url FROM listing_rows)
WHERE url <> ''
