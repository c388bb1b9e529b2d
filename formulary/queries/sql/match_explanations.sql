-- uses: silver_to_gold
WITH cells AS (SELECT * FROM product_vectors JOIN cells_of_silver USING (product_id, ingredient)),
pairs AS (SELECT left_id, right_id FROM silver_to_gold WHERE rank = 1),
l AS (SELECT * REPLACE (coalesce(position, 999) AS position) FROM pairs JOIN cells ON product_id = left_id),
r AS (SELECT * REPLACE (coalesce(position, 999) AS position) FROM pairs JOIN cells ON product_id = right_id)
SELECT
    left_id,
    ingredient,
    right_id,
    CASE
        WHEN l.position IS NULL THEN 'right_only'
        WHEN r.position IS NULL THEN 'left_only'
        ELSE 'shared'
    END AS presence,
    l.position AS left_position,
    r.position AS right_position,
    coalesce(l.weight * r.weight, 0) AS contribution
FROM l
FULL JOIN r USING (left_id, right_id, ingredient)
