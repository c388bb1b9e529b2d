-- uses: text_ingredients
WITH newest AS (
    SELECT DISTINCT
        record_id AS product_id,
        source,
        product_url,
        trim(product_url, ' ') AS url,
        nullif(trim(brand, ' '), '') AS brand,
        nullif(trim(product_name, ' '), '') AS product_name,
        try_cast(replace(regexp_extract(price, '\d+[.,]\d+'), ',', '.') AS DOUBLE) AS price_eur,
        ingredients AS text
    FROM catalog_drops
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY source)
),
cells AS (
    SELECT product_id, ingredient, position FROM newest JOIN text_ingredients USING (text) WHERE product_url <> ''
),
products AS (SELECT * FROM newest SEMI JOIN cells USING (product_id)),
raw AS (
    SELECT *, ln((SELECT count(*) FROM products) / count(*) OVER (PARTITION BY ingredient)) / position AS value
    FROM cells
),
weights AS (SELECT *, value / (sqrt(sum(value * value) OVER (PARTITION BY product_id)) + 1e-10) AS weight FROM raw),
scores AS (
    SELECT a.product_id AS a_id, b.product_id AS b_id, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b USING (ingredient)
    WHERE a.product_id IN (SELECT product_id FROM products WHERE source = 'premium')
    GROUP BY ALL
)
SELECT
    l.product_id AS left_record_id,
    row_number() OVER (PARTITION BY l.product_id ORDER BY round(coalesce(score, 0), 9) DESC, r.product_id)::INT AS rank,
    r.product_id AS right_record_id,
    l.product_name AS left_product_name, l.brand AS left_brand, l.price_eur AS left_price_eur, l.url AS left_url,
    r.product_name AS right_product_name, r.brand AS right_brand, r.price_eur AS right_price_eur, r.url AS right_url,
    round(coalesce(score, 0), 4) AS cosine_similarity
FROM products l
JOIN products r ON l.source = 'premium' AND r.source = 'budget'
LEFT JOIN scores ON a_id = l.product_id AND b_id = r.product_id
WHERE coalesce(score, 0) < 0.9999
    AND upper(replace(l.brand, 'ß', 'SS')) IS DISTINCT FROM upper(replace(r.brand, 'ß', 'SS'))
QUALIFY rank <= 3
