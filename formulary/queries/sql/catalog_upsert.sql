-- uses: observations
SELECT
    source, url, brand, product_name, price, ingredients,
    min(drop_date) OVER offer AS first_drop,
    drop_date AS last_drop,
    count(*) OVER offer::INT AS n_drops,
    drop_date = (SELECT max(drop_date) FROM catalog_drops d WHERE d.source = observations.source) AS active
FROM observations
WINDOW offer AS (PARTITION BY source, url)
QUALIFY drop_date = max(drop_date) OVER offer
