-- uses: scored_pairs
SELECT left_id, right_id, score, n_shared FROM scored_pairs WHERE round(score, 9) >= 0.8
