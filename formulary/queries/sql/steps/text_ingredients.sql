-- uses: judged_pieces
-- The ingredients of every distinct printed list.
SELECT text, token AS ingredient, row_number() OVER (PARTITION BY text ORDER BY piece_no)::INT AS position
FROM judged_pieces
WHERE reason IS NULL
