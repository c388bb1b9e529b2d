-- uses: cells_of_silver, ingredient_idf
WITH counted AS (SELECT * FROM cells_of_silver JOIN ingredient_idf USING (ingredient))
SELECT
    a.ingredient AS ingredient_a,
    b.ingredient AS ingredient_b,
    count(*) AS n_both,
    a.doc_freq AS n_a,
    b.doc_freq AS n_b,
    n_both * (SELECT count(DISTINCT product_id) FROM ingredient_rows) / (n_a * n_b) AS lift
FROM counted a
JOIN counted b ON a.product_id = b.product_id AND a.ingredient < b.ingredient
GROUP BY a.ingredient, b.ingredient, a.doc_freq, b.doc_freq
HAVING n_both >= 5
