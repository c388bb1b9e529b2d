-- uses: product_vectors
SELECT
    count(DISTINCT product_id) AS n_products,
    count(DISTINCT ingredient) AS n_ingredients,
    count(*) FILTER (idf > 0) AS n_nonzero,
    100 * (1 - n_nonzero / nullif(n_products * n_ingredients, 0)) AS pct_zero
FROM product_vectors
