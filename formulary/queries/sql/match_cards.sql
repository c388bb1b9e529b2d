-- uses: served_rows
SELECT
    left_product_name,
    match_no,
    rank,
    right_product_name,
    coalesce('€' || round(nullif(left_price_eur, 0), 2), 'Price unavailable') AS left_price_label,
    coalesce('€' || round(nullif(right_price_eur, 0), 2), '—') AS right_price_label,
    trunc(cosine_similarity::DOUBLE * 100)::INT AS match_percent,
    (nullif(left_price_eur, 0) - nullif(right_price_eur, 0))::DECIMAL(18, 4) AS savings,
    if(savings > 0, 'Save €', '+€') || round(abs(savings), 2) AS savings_label
FROM served_rows
