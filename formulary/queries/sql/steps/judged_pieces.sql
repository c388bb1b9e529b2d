-- uses: text_pieces
-- Every piece as a cleaned token, with the reason for which it is dropped, if any.
WITH cleaned AS (
    SELECT
        text,
        piece_no,
        trim(regexp_replace(piece, '[/\\].*', ''), ' ') AS cut,
        trim(regexp_replace(cut, '\s*\([^)]*\)', '', 'g'), ' ') AS unbracketed,
        trim(regexp_replace(unbracketed, '\s+\d+\s*%', '', 'g'), ' ') AS name,
        CASE
            WHEN name IN (
                'WATER', 'EAU', 'DEIONIZED WATER', 'PURIFIED WATER', 'DISTILLED WATER',
                'WATERAQUAEAU', 'WASSERAQUAEAU', 'AQUA [WATER]', 'WATER [AQUA]'
            ) THEN 'AQUA'
            ELSE name
        END AS token
    FROM text_pieces
)
SELECT
    text,
    piece_no,
    token,
    CASE
        WHEN regexp_matches(token, 'HERGESTELLT|ATHERISCH|BIO-ZUTAT|NATURLICH|^[-\d\s]+$|EXCLUSIVE.*COMPLEX')
            OR regexp_matches(token, '^[A-Z]+''S\s|PP[MB]\)?$|^\d+%$|^\d+(PPM|\s)') THEN 'footnote'
        WHEN length(token) < 3 THEN 'too_short'
        WHEN regexp_matches(token, '^CI\s+\d+$') THEN 'colour_code'
        WHEN piece_no > min(piece_no) OVER (PARTITION BY text, token) THEN 'repeat'
    END AS reason
FROM cleaned
