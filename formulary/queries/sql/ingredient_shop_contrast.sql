-- uses: cells_of_silver, product_dimension
SELECT
    ingredient,
    count(*) FILTER (source = 'premium') AS n_premium,
    count(*) FILTER (source = 'budget') AS n_budget,
    n_premium / (SELECT nullif(count(*), 0) FROM product_dimension WHERE source = 'premium') AS premium_share,
    n_budget / (SELECT nullif(count(*), 0) FROM product_dimension WHERE source = 'budget') AS budget_share,
    avg(position) FILTER (source = 'premium') AS premium_position,
    avg(position) FILTER (source = 'budget') AS budget_position
FROM cells_of_silver
JOIN product_dimension USING (product_id)
GROUP BY ingredient
