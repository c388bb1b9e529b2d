-- uses: observations, text_ingredients
WITH cells AS (
    SELECT record_id, drop_date, ingredient, position FROM observations JOIN text_ingredients ON text = ingredients
),
products AS (
    SELECT record_id, drop_date, source, url, upper(replace(nullif(trim(brand, ' '), ''), 'ß', 'SS')) AS brand
    FROM observations SEMI JOIN cells USING (record_id)
),
raw AS (
    SELECT *, ln(
        count(DISTINCT record_id) OVER (PARTITION BY drop_date) / count(*) OVER (PARTITION BY drop_date, ingredient)
    ) / position AS value
    FROM cells
),
weights AS (SELECT *, value / (sqrt(sum(value * value) OVER (PARTITION BY record_id)) + 1e-10) AS weight FROM raw),
scores AS (
    SELECT a.record_id AS a_id, b.record_id AS b_id, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b USING (drop_date, ingredient)
    GROUP BY ALL
),
best AS (
    SELECT l.url AS left_url, l.drop_date, r.url AS right_url, round(coalesce(score, 0), 4) AS cosine_similarity
    FROM products l
    JOIN products r ON l.drop_date = r.drop_date AND l.source = 'premium' AND r.source = 'budget'
    LEFT JOIN scores ON a_id = l.record_id AND b_id = r.record_id
    WHERE coalesce(score, 0) < 0.9999 AND l.brand IS DISTINCT FROM r.brand
    QUALIFY row_number() OVER (PARTITION BY l.record_id ORDER BY round(coalesce(score, 0), 9) DESC, r.url) = 1
)
SELECT
    *,
    lag(right_url) OVER (PARTITION BY left_url ORDER BY drop_date) AS previous_right_url,
    coalesce(previous_right_url <> right_url, false) AS changed
FROM best
