-- uses: cells_of_silver, ingredient_idf
SELECT
    product_id,
    ingredient,
    1::DOUBLE / coalesce(position, 999) AS tf,
    idf,
    tf * idf AS tfidf,
    tfidf / (sqrt(sum(tfidf * tfidf) OVER (PARTITION BY product_id)) + 1e-10) AS weight
FROM cells_of_silver
JOIN ingredient_idf USING (ingredient)
