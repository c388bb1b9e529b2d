-- uses: ingredient_idf
WITH names AS (SELECT ingredient, doc_freq, length(ingredient) AS size FROM ingredient_idf),
near AS (
    SELECT a.ingredient, a.doc_freq, b.ingredient AS suggestion, b.doc_freq AS suggestion_freq,
        if(a.size >= b.size, a.ingredient, b.ingredient) AS longer,
        if(a.size >= b.size, b.ingredient, a.ingredient) AS shorter,
        (a.size = b.size)::INT AS n_replaced
    FROM names a
    JOIN names b ON b.doc_freq >= 5 * a.doc_freq AND abs(a.size - b.size) <= 1
    -- DuckDB counts edits in bytes, of which a character has at most four.
    WHERE levenshtein(a.ingredient, b.ingredient) <= 4
)
SELECT ingredient, doc_freq, suggestion, suggestion_freq
FROM near, unnest(range(length(longer))) cuts(cut)
WHERE left(longer, cut) = left(shorter, cut) AND substr(longer, cut + 2) = substr(shorter, cut + 1 + n_replaced)
QUALIFY row_number() OVER (PARTITION BY ingredient ORDER BY suggestion_freq DESC, suggestion) = 1
