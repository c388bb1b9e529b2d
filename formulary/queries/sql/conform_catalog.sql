-- uses: joined_bronze
SELECT * EXCLUDE (text), nullif(trim(text, ' '), '') AS ingredients_raw FROM joined_bronze
