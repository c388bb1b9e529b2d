-- The detail rows of both shops, and whether each holds anything besides its URL.
SELECT *, concat(brand, product_name, ingredients) <> '' AS succeeded
FROM (
    SELECT 'premium' AS source, url, brand, product_name, ingredients FROM premium_details
    UNION ALL
    SELECT 'budget', url, brand, product_name, ingredients FROM budget_details
)
