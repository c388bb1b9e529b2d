-- uses: product_dimension, product_vectors
-- Every pair of a premium and a budget product.
WITH scores AS (
    SELECT l.product_id AS left_id, r.product_id AS right_id, sum(l.weight * r.weight) AS score, count(*) AS n
    FROM (SELECT * FROM product_vectors JOIN product_dimension USING (product_id) WHERE source = 'premium') l
    JOIN product_vectors r USING (ingredient)
    GROUP BY ALL
)
SELECT
    l.product_id AS left_id,
    r.product_id AS right_id,
    l.product_name AS left_product_name, l.brand AS left_brand, l.price_eur AS left_price_eur, l.url AS left_url,
    r.product_name AS right_product_name, r.brand AS right_brand, r.price_eur AS right_price_eur, r.url AS right_url,
    coalesce(score, 0) AS score,
    coalesce(n, 0)::INT AS n_shared,
    upper(replace(l.brand, 'ß', 'SS')) IS NOT DISTINCT FROM upper(replace(r.brand, 'ß', 'SS')) AS same_brand
FROM product_dimension l
JOIN product_dimension r ON l.source = 'premium' AND r.source = 'budget'
LEFT JOIN scores s ON s.left_id = l.product_id AND s.right_id = r.product_id
