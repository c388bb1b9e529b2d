-- uses: cells_of_silver, product_dimension
WITH shops AS (SELECT product_id, source, count(*) OVER (PARTITION BY source) AS size FROM product_dimension),
ones AS (
    SELECT *, count(*) OVER (PARTITION BY source, ingredient) AS n
    FROM cells_of_silver JOIN shops USING (product_id)
    QUALIFY n >= 5 AND 100 * n >= size
),
twos AS (
    SELECT s.product_id, s.source, s.size, [s.ingredient, o.ingredient] AS names,
        count(*) OVER (PARTITION BY s.source, s.ingredient, o.ingredient) AS n_twos
    FROM ones s JOIN ones o ON o.product_id = s.product_id AND o.ingredient > s.ingredient
    QUALIFY n_twos >= 5 AND 100 * n_twos >= s.size
),
threes AS (
    SELECT s.product_id, s.source, s.size, s.names || [o.ingredient] AS names,
        count(*) OVER (PARTITION BY s.source, s.names, o.ingredient) AS n_threes
    FROM twos s JOIN ones o ON o.product_id = s.product_id AND o.ingredient > s.names[2]
    QUALIFY n_threes >= 5 AND 100 * n_threes >= s.size
),
fours AS (
    SELECT s.product_id, s.source, s.size, s.names || [o.ingredient] AS names,
        count(*) OVER (PARTITION BY s.source, s.names, o.ingredient) AS n_fours
    FROM threes s JOIN ones o ON o.product_id = s.product_id AND o.ingredient > s.names[3]
    QUALIFY n_fours >= 5 AND 100 * n_fours >= s.size
)
SELECT
    source,
    array_to_string(names, '|') AS ingredient_set,
    len(names)::INT AS set_size,
    count(*) AS n_products,
    count(*) / size AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY source, names, size
