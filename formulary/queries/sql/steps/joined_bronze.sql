-- Listing rows paired with their detail rows, with the list as printed.
WITH pairs AS (
    SELECT 'premium' AS source, l.url, l.brand, l.series AS product_name, l.price, d.ingredients
    FROM premium_listings l
    JOIN premium_details d ON trim(l.url, ' ') = nullif(trim(d.url, ' '), '')
    UNION ALL
    SELECT 'budget', l.product_url, d.brand, d.product_name, d.price, d.ingredients
    FROM budget_listings l
    LEFT JOIN budget_details d ON trim(l.product_url, ' ') = nullif(trim(d.url, ' '), '')
    WHERE l.product_url <> ''
)
SELECT
    source,
    trim(url, ' ') AS url,
    nullif(trim(brand, ' '), '') AS brand,
    nullif(trim(product_name, ' '), '') AS product_name,
    try_cast(replace(regexp_extract(price, '\d+[.,]\d+'), ',', '.') AS DOUBLE) AS price_eur,
    ingredients AS text
FROM pairs
