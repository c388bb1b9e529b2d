-- uses: product_dimension, product_vectors
WITH cells AS (
    SELECT *, bool_or(source = 'budget') OVER (PARTITION BY ingredient) AS is_stocked
    FROM product_vectors JOIN product_dimension USING (product_id)
)
SELECT
    product_id,
    count(*) FILTER (NOT is_stocked) AS n_missing,
    first(ingredient ORDER BY round(weight, 9) DESC, ingredient) FILTER (NOT is_stocked) AS heaviest_missing,
    sqrt(sum(if(is_stocked, weight * weight, 0))) AS best_possible_score
FROM cells
WHERE source = 'premium'
GROUP BY product_id
HAVING n_missing > 0
