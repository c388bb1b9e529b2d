-- uses: text_ingredients
WITH cells AS (
    SELECT record_id, drop_date, ingredient, count(DISTINCT record_id) OVER (PARTITION BY drop_date) AS n_products
    FROM catalog_drops JOIN text_ingredients ON text = ingredients
    WHERE product_url <> ''
)
SELECT drop_date, ingredient, count(DISTINCT record_id) AS doc_freq, n_products, ln(n_products / doc_freq) AS idf
FROM cells
GROUP BY drop_date, ingredient, n_products
