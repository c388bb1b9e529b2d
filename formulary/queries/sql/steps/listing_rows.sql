-- The listing rows of both shops.
SELECT 'premium' AS source, url, brand FROM premium_listings
UNION ALL
SELECT 'budget', product_url, brand FROM budget_listings
