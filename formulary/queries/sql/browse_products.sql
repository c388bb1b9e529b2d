-- uses: items
SELECT
    search_id,
    left_product_name,
    row_number() OVER (PARTITION BY search_id ORDER BY cosine_similarity DESC, left_product_name) AS list_position,
    count(*) OVER (PARTITION BY search_id) AS n_results,
    left_brand,
    cosine_similarity::DOUBLE AS best_similarity,
    n_matches
FROM saved_searches, items
WHERE (brand IS NULL OR brand = left_brand)
    AND (min_similarity IS NULL OR isnan(min_similarity) OR min_similarity <= cosine_similarity::DOUBLE)
    AND (
        search_text IS NULL
        OR contains(lower(left_product_name), lower(search_text))
        OR contains(lower(left_brand), lower(search_text))
    )
