-- uses: listing_rows, detail_rows
WITH both_sides AS (
    SELECT source, trim(url, ' ') AS url, brand, true AS is_listing FROM listing_rows
    UNION ALL
    SELECT source, trim(url, ' '), brand, false FROM detail_rows
),
branded AS (SELECT *, regexp_replace(brand, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped FROM both_sides)
SELECT
    source,
    url,
    count(*) FILTER (is_listing) AS n_listing,
    count(*) FILTER (NOT is_listing) AS n_detail,
    n_listing * n_detail AS n_joined,
    CASE
        WHEN n_detail = 0 THEN 'no_detail'
        WHEN n_listing = 0 THEN 'no_listing'
        WHEN n_listing = 1 AND n_detail = 1 THEN 'one_to_one'
        ELSE 'multiplied'
    END AS status,
    count(DISTINCT nullif(upper(replace(stripped, 'ß', 'SS')), '')) > 1 AS brand_conflict
FROM branded
WHERE url <> ''
GROUP BY source, url
