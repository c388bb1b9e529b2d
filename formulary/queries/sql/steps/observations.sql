-- The last record of each offer in each drop.
SELECT
    trim(product_url, ' ') AS url,
    try_cast(replace(regexp_extract(price, '\d+[.,]\d+'), ',', '.') AS DOUBLE) AS price_eur,
    *
FROM catalog_drops
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY source, url, drop_date ORDER BY record_id DESC) = 1
