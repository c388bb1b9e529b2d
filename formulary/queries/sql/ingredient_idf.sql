SELECT
    ingredient,
    count(DISTINCT product_id) AS doc_freq,
    ln((SELECT count(DISTINCT product_id) FROM ingredient_rows) / doc_freq) AS idf
FROM ingredient_rows
GROUP BY ingredient
