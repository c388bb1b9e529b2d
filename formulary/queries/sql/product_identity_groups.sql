WITH RECURSIVE listed AS (
    SELECT list_distinct([
        'gtin:' || nullif(regexp_replace(gtin, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        'dan:' || nullif(regexp_replace(dan, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        'url:' || nullif(regexp_replace(product_url, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
    ]) AS identifiers
    FROM budget_listings
),
links AS (SELECT DISTINCT a, b FROM listed, unnest(identifiers) x(a), unnest(identifiers) y(b)),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
),
grouped AS (SELECT a AS identifier, min(b) AS group_id, count(*) AS n_identifiers FROM reached GROUP BY a),
sizes AS (SELECT group_id, count(*) AS n_rows FROM listed JOIN grouped ON identifier = identifiers[1] GROUP BY ALL)
SELECT identifier, group_id, n_identifiers, n_rows FROM grouped JOIN sizes USING (group_id)
