-- Each product's distinct ingredients.
SELECT DISTINCT product_id, ingredient, position FROM ingredient_rows
