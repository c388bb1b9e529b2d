-- uses: items
SELECT
    left_product_name,
    left_brand AS brand,
    dense_rank() OVER (ORDER BY left_brand) AS brand_no,
    row_number() OVER (PARTITION BY left_brand ORDER BY left_product_name) AS product_no,
    count(*) OVER (PARTITION BY left_brand) AS n_products
FROM items
WHERE left_brand IS NOT NULL
