-- The numbered pieces of every distinct printed list.
WITH texts AS (
    SELECT ingredients AS text FROM premium_details
    UNION SELECT ingredients FROM budget_details
    UNION SELECT ingredients FROM catalog_drops
),
rewritten AS (
    SELECT
        text,
        regexp_replace(trim(text, ' '), '[\t-\r\x85\pZ]+', ' ', 'g') AS t0,
        trim(regexp_replace(t0, '(?i)^ingredients\s*[/:;,]?\s*inci\s*:', ''), ' ') AS t1,
        trim(regexp_replace(t1, '(?i)^ingredients\s*/[^:]+:', ''), ' ') AS t2,
        trim(regexp_replace(t2, '(?i)^ingredients\s*[/:;]', ''), ' ') AS t3,
        trim(regexp_replace(t3, '(?i)^ingredients\s*:', ''), ' ') AS t4,
        trim(regexp_replace(t4, '(?i)^ingredients\s', ''), ' ') AS t5,
        trim(regexp_replace(t5, '(?i)^inci\s*:', ''), ' ') AS t6,
        trim(regexp_replace(t6, '(?i)^inci\s', ''), ' ') AS t7,
        regexp_replace(t7, '(?i)\(aqua[^)]*\)', '', 'g') AS t8,
        regexp_replace(t8, '(?i)\(water[^)]*\)', '', 'g') AS t9,
        regexp_replace(t9, '(?i)\(eau[^)]*\)', '', 'g') AS t10,
        upper(replace(regexp_replace(t10, '\s*[|*·•.]\s*', ',', 'g'), 'ß', 'SS')) AS t11,
        string_split(regexp_replace(t11, '(\d),(\d)', '\1' || chr(10) || '\2', 'g'), ',') AS parts
    FROM texts
),
parts AS (
    SELECT text, trim(replace(unnest(parts), chr(10), ','), ' ') AS piece, generate_subscripts(parts, 1) AS place
    FROM rewritten
)
SELECT text, row_number() OVER (PARTITION BY text ORDER BY place)::INT AS piece_no, piece
FROM parts
WHERE piece <> ''
