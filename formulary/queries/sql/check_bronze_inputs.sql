SELECT *, n_rows < 100 AS few_rows
FROM (
    SELECT 'premium_listings' AS input, count(*) AS n_rows FROM premium_listings
    UNION ALL SELECT 'premium_details', count(*) FROM premium_details
    UNION ALL SELECT 'budget_listings', count(*) FROM budget_listings
    UNION ALL SELECT 'budget_details', count(*) FROM budget_details
)
