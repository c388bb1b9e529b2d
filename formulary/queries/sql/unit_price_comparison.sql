WITH listed AS (
    SELECT 'premium' AS source, product_type AS section, base_price FROM premium_listings
    UNION ALL
    SELECT 'budget', subcategory, base_price FROM budget_listings
),
parsed AS (
    SELECT
        source,
        regexp_replace(section, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        regexp_replace(base_price, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
        regexp_extract(spaced, '(\d[\d.]*,\d+) *€ *(?:/|je) *(\d+) *(ml|l|g|kg)', ['a', 'q', 'u']) AS found,
        try_cast(replace(replace(found['a'], '.', ''), ',', '.') AS DOUBLE) AS amount,
        try_cast(found['q'] AS DOUBLE) / if(found['u'] IN ('ml', 'g'), 1000, 1) AS quantity
    FROM listed
)
SELECT
    source,
    coalesce(nullif(stripped, ''), 'unknown') AS category,
    if(found['u'] IN ('ml', 'l'), 'l', 'kg') AS unit,
    count(*) AS n_rows,
    min(amount / quantity) AS min_price,
    median(amount / quantity) AS median_price,
    max(amount / quantity) AS max_price
FROM parsed
WHERE amount > 0 AND quantity > 0
GROUP BY ALL
