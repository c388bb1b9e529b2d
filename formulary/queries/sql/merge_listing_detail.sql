SELECT
    l.product_url, l.subcategory, l.brand AS brand_search, l.name, l.price AS price_search,
    l.base_price AS base_price_search, l.rating AS rating_search, l.review_count AS review_count_search,
    l.availability, l.gtin, l.dan, l.image_url,
    d.brand, d.product_name, d.price, d.base_price, d.rating, d.review_count, d.ingredients
FROM budget_listings l
LEFT JOIN budget_details d ON trim(l.product_url, ' ') = nullif(trim(d.url, ' '), '')
