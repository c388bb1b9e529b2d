-- uses: items
SELECT
    count(*) AS n_products,
    count(DISTINCT left_brand) AS n_brands,
    coalesce(avg(cosine_similarity), 0)::DOUBLE AS avg_similarity,
    coalesce(avg(saving), 0)::DOUBLE AS avg_saving,
    round_even(coalesce(avg(cosine_similarity * 100), 0)::DOUBLE, 0)::BIGINT || '%' AS similarity_label,
    '€' || round_even(avg_saving, 0)::BIGINT AS saving_label
FROM items
