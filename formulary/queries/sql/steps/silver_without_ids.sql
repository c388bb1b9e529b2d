-- uses: joined_bronze, text_ingredients
-- The rows of the silver job, less the product id, whose text is the job's own choice.
SELECT source, brand, product_name, price_eur, url, ingredient, position
FROM joined_bronze
JOIN text_ingredients USING (text)
