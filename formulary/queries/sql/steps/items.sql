-- uses: served_rows
-- Every item by its first match, with what that match saves if it is cheaper.
SELECT
    *,
    CASE
        WHEN right_price_eur > 0 AND right_price_eur < left_price_eur THEN left_price_eur - right_price_eur
    END AS saving
FROM served_rows
WHERE match_no = 1
