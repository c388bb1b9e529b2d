-- uses: detail_rows, text_ingredients
SELECT source, url, ingredient, position FROM detail_rows JOIN text_ingredients ON text = ingredients
