SELECT *, bad_positions OR conflicting_fields OR broken_ingredient AS quarantined
FROM (
    SELECT product_id,
           sum(n_copies)::BIGINT AS n_rows,
           count(DISTINCT ingredient)::INTEGER AS n_ingredients,
           list(coalesce(position, 0) ORDER BY position) != range(1, count(DISTINCT ingredient) + 1) AS bad_positions,
           count(DISTINCT (source, brand, product_name, price_eur, url)) > 1 AS conflicting_fields,
           bool_or(
               length(ingredient) < 3 OR length(replace(ingredient, '(', '')) != length(replace(ingredient, ')', ''))
           ) AS broken_ingredient
    FROM (
        SELECT product_id, source, brand, product_name, price_eur, url, ingredient, position, count(*) AS n_copies
        FROM ingredient_rows
        GROUP BY ALL
    )
    GROUP BY product_id
)
