SELECT subcategory, count(*) AS n_products FROM budget_listings GROUP BY subcategory
