-- uses: detail_rows, judged_pieces
SELECT reason, token, count(*) AS n_dropped, count(DISTINCT url) AS n_urls
FROM detail_rows
JOIN judged_pieces ON text = ingredients
WHERE reason IS NOT NULL
GROUP BY ALL
