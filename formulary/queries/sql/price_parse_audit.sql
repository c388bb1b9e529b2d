WITH prices AS (
    SELECT 'premium_listings' AS table_name, price FROM premium_listings
    UNION ALL SELECT 'budget_listings', price FROM budget_listings
    UNION ALL SELECT 'budget_details', price FROM budget_details
),
judged AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(coalesce(price, ''), '[\t-\r\x85\pZ]*') THEN 'missing'
            WHEN NOT regexp_matches(price, '\d') THEN 'no_number'
            WHEN NOT regexp_matches(price, '\d+[.,]\d+') THEN 'whole_euros'
            WHEN regexp_matches(price, '\d\.\d{3},\d') THEN 'thousands'
            WHEN len(regexp_extract_all(price, '\d+[.,]\d+')) > 1 THEN 'several'
            WHEN try_cast(replace(regexp_extract(price, '\d+[.,]\d+'), ',', '.') AS DOUBLE) = 0 THEN 'zero'
            ELSE 'ok'
        END AS outcome
    FROM prices
)
SELECT table_name, outcome, count(*) AS n_rows, min(price) FILTER (outcome <> 'missing') AS example
FROM judged
GROUP BY ALL
