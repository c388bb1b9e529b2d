-- uses: bronze_matches
-- What a full refresh publishes, less the item's own fields, which may be those of any of its products.
SELECT
    left_product_name,
    count(*) OVER (PARTITION BY left_product_name)::INT AS n_matches,
    rank,
    right_product_name,
    right_brand,
    try_cast(right_price_eur::VARCHAR AS DECIMAL(18, 4)) AS right_price_eur,
    right_url,
    try_cast(cosine_similarity::VARCHAR AS DECIMAL(18, 4)) AS cosine_similarity
FROM bronze_matches
WHERE left_product_name IS NOT NULL
