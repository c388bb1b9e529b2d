-- uses: scored_pairs
SELECT left_id, right_id, score, same_brand, nullif(left_price_eur, 0) - nullif(right_price_eur, 0) AS price_gap
FROM scored_pairs
WHERE score >= 0.9999
