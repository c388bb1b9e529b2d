SELECT
    left_product_name,
    count(DISTINCT left_id) AS n_products,
    count(DISTINCT left_url) AS n_urls,
    count(DISTINCT upper(replace(left_brand, 'ß', 'SS'))) AS n_brands,
    count(*) AS n_matches,
    first(left_id ORDER BY rank, left_id) AS shown_left_id
FROM match_rows
WHERE left_product_name IS NOT NULL
GROUP BY left_product_name
HAVING n_products >= 2
