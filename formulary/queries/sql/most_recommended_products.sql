SELECT
    right_id,
    count(DISTINCT left_id) AS n_recommended,
    count(*) FILTER (rank = 1) AS n_best,
    count(DISTINCT upper(replace(left_brand, 'ß', 'SS'))) AS n_left_brands,
    avg(cosine_similarity) AS avg_similarity,
    rank() OVER (ORDER BY n_recommended DESC) AS popularity_rank
FROM match_rows
GROUP BY right_id
