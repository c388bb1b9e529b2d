SELECT
    product_id, source, brand, product_name, price_eur, url,
    count(DISTINCT ingredient) OVER (PARTITION BY product_id)::INT AS n_ingredients
FROM ingredient_rows
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY position NULLS LAST, ingredient) = 1
