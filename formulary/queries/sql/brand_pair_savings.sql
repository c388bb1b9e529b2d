WITH best AS (
    SELECT
        upper(replace(left_brand, 'ß', 'SS')) AS left_brand,
        upper(replace(right_brand, 'ß', 'SS')) AS right_brand,
        cosine_similarity,
        CASE
            WHEN right_price_eur > 0 AND right_price_eur < left_price_eur AND NOT isnan(left_price_eur)
            THEN left_price_eur - right_price_eur
        END AS saving
    FROM match_rows
    WHERE rank = 1 AND left_brand IS NOT NULL AND right_brand IS NOT NULL
)
SELECT
    left_brand,
    right_brand,
    count(*) AS n_products,
    count(*) / sum(count(*)) OVER (PARTITION BY left_brand) AS share,
    avg(cosine_similarity) AS avg_similarity,
    count(saving) AS n_cheaper,
    coalesce(avg(saving), 0) AS avg_saving
FROM best
GROUP BY left_brand, right_brand
