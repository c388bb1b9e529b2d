-- uses: cells_of_silver
WITH RECURSIVE reached AS (
    SELECT spelling, preferred FROM ingredient_synonyms
    UNION
    SELECT r.spelling, s.preferred FROM reached r JOIN ingredient_synonyms s ON s.spelling = r.preferred
),
ends AS (
    SELECT spelling, min(preferred) AS preferred
    FROM reached
    WHERE preferred NOT IN (SELECT spelling FROM ingredient_synonyms)
        OR preferred IN (SELECT spelling FROM reached WHERE spelling = preferred)
    GROUP BY spelling
),
merged AS (
    SELECT product_id, coalesce(preferred, ingredient) AS name, min(coalesce(position, 999)) AS place, count(*) AS n
    FROM cells_of_silver
    LEFT JOIN ends ON spelling = ingredient
    GROUP BY ALL
)
SELECT
    product_id,
    name AS ingredient,
    row_number() OVER (PARTITION BY product_id ORDER BY place, name)::INT AS position,
    n::INT AS n_spellings
FROM merged
