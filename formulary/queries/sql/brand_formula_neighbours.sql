-- uses: product_dimension, product_vectors
WITH branded AS (
    SELECT product_id, source, upper(replace(brand, 'ß', 'SS')) AS name,
        count(*) OVER (PARTITION BY source, name) AS size
    FROM product_dimension
    WHERE brand IS NOT NULL
),
ranges AS (
    SELECT source, name, size, ingredient, sum(weight) AS total,
        sqrt(sum(total * total) OVER (PARTITION BY source, name)) AS norm
    FROM branded JOIN product_vectors USING (product_id)
    WHERE weight > 0
    GROUP BY source, name, size, ingredient
)
SELECT
    l.name AS left_brand,
    row_number() OVER (
        PARTITION BY l.name ORDER BY round(sum(l.total * r.total / l.norm / r.norm), 9) DESC, r.name
    )::INT AS rank,
    r.name AS right_brand,
    sum(l.total * r.total / l.norm / r.norm) AS score,
    l.size AS n_left,
    r.size AS n_right
FROM ranges l
JOIN ranges r ON l.ingredient = r.ingredient AND l.source = 'premium' AND r.source = 'budget' AND l.name <> r.name
GROUP BY l.name, r.name, l.size, r.size
QUALIFY rank <= 3
