SELECT
    count(DISTINCT left_product_name) AS n_names,
    count(*) AS n_rows,
    avg(cosine_similarity) FILTER (rank = 1) AS avg_best_similarity
FROM match_rows
