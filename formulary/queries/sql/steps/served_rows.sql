-- The matches of every item in their served order, with numbers at four places.
SELECT
    left_product_name,
    row_number() OVER item::INT AS match_no,
    first_value(left_brand) OVER item AS left_brand,
    try_cast(first_value(left_price_eur) OVER item::VARCHAR AS DECIMAL(18, 4)) AS left_price_eur,
    first_value(left_url) OVER item AS left_url,
    rank,
    right_product_name,
    right_brand,
    try_cast(right_price_eur::VARCHAR AS DECIMAL(18, 4)) AS right_price_eur,
    right_url,
    try_cast(cosine_similarity::VARCHAR AS DECIMAL(18, 4)) AS cosine_similarity,
    count(*) OVER (PARTITION BY left_product_name)::INT AS n_matches
FROM match_rows
WHERE left_product_name IS NOT NULL
WINDOW item AS (PARTITION BY left_product_name ORDER BY rank, left_id)
