-- uses: observations
WITH weeks AS (
    SELECT source, drop_date AS later, lag(drop_date) OVER (PARTITION BY source ORDER BY drop_date) AS earlier
    FROM (SELECT DISTINCT source, drop_date FROM catalog_drops)
    QUALIFY earlier IS NOT NULL
),
a AS (SELECT * FROM observations JOIN weeks USING (source) WHERE drop_date = earlier),
b AS (SELECT * FROM observations JOIN weeks USING (source) WHERE drop_date = later)
SELECT
    source,
    url,
    later AS drop_date,
    CASE WHEN a.record_id IS NULL THEN 'added' WHEN b.record_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    change = 'changed' AND a.brand IS DISTINCT FROM b.brand AS brand_changed,
    change = 'changed' AND a.product_name IS DISTINCT FROM b.product_name AS name_changed,
    change = 'changed' AND a.price IS DISTINCT FROM b.price AS price_changed,
    change = 'changed' AND a.ingredients IS DISTINCT FROM b.ingredients AS ingredients_changed
FROM a
FULL JOIN b USING (source, url, later)
WHERE change <> 'changed' OR brand_changed OR name_changed OR price_changed OR ingredients_changed
