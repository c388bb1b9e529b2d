WITH parsed AS (
    SELECT
        regexp_replace(brand, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        try_cast(replace(regexp_extract(price, '\d+[.,]\d+'), ',', '.') AS DOUBLE) AS asked,
        try_cast(replace(regexp_extract(uvp_price, '\d+[.,]\d+'), ',', '.') AS DOUBLE) AS recommended,
        CASE WHEN asked > 0 AND asked < recommended THEN 100 * (1 - asked / recommended) END AS discount
    FROM premium_listings
)
SELECT
    upper(replace(stripped, 'ß', 'SS')) AS brand,
    count(*) AS n_rows,
    count(*) FILTER (asked > 0 AND recommended > 0) AS n_compared,
    count(discount) AS n_discounted,
    avg(discount) AS avg_discount,
    max(discount) AS max_discount
FROM parsed
WHERE stripped <> ''
GROUP BY ALL
