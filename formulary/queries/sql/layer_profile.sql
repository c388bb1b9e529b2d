SELECT
    coalesce(source, 'all') AS source,
    count(*) AS n_rows,
    count(DISTINCT product_id) AS n_products,
    count(DISTINCT ingredient) AS n_ingredients
FROM ingredient_rows
GROUP BY ROLLUP (ingredient_rows.source)
