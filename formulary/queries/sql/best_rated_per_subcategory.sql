WITH parsed AS (
    SELECT
        subcategory,
        trim(product_url, ' ') AS url,
        try_cast(regexp_extract(trim(rating, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS rating,
        try_cast(regexp_extract(trim(review_count, ' '), '^(\d+)(\.\d+)?$', 1) AS BIGINT) AS review_count
    FROM budget_listings
),
products AS (
    SELECT *
    FROM parsed
    WHERE url <> '' AND rating BETWEEN 0 AND 5 AND review_count >= 20
    QUALIFY row_number() OVER (PARTITION BY subcategory, url ORDER BY rating DESC, review_count DESC) = 1
)
SELECT
    subcategory,
    row_number() OVER (PARTITION BY subcategory ORDER BY rating DESC, review_count DESC, url)::INT AS rank,
    url,
    rating,
    review_count
FROM products
QUALIFY rank <= 10
