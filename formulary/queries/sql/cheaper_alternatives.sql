-- uses: scored_pairs
SELECT
    left_id,
    row_number() OVER (PARTITION BY left_id ORDER BY round(score, 9) DESC, right_id)::INT AS rank,
    right_id,
    score,
    left_price_eur - right_price_eur AS savings
FROM scored_pairs
WHERE score > 0 AND score < 0.9999 AND NOT same_brand AND right_price_eur > 0 AND right_price_eur < left_price_eur
QUALIFY rank <= 3
