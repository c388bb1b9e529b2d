-- uses: items
SELECT
    setting::INT AS threshold_percent,
    count(left_product_name) AS n_products,
    count(DISTINCT left_brand) AS n_brands,
    count(saving) AS n_cheaper,
    coalesce(avg(saving), 0)::DOUBLE AS avg_saving
FROM range(0, 101, 5) settings(setting)
LEFT JOIN items ON cosine_similarity * 100 >= setting
GROUP BY setting
