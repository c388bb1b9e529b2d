-- uses: joined_bronze
-- The products of the bronze tables, numbered in the order that settles equal scores.
SELECT row_number() OVER (ORDER BY url, product_name, brand, price_eur, text, source) AS product_id, *
FROM joined_bronze
