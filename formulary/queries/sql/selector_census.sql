WITH sightings AS (
    SELECT DISTINCT
        page_id, source, kind, fetched_at, attribute,
        unnest(regexp_extract_all(html, attribute || '=["'']([^"'']+)["'']', 1)) AS marker
    FROM shop_pages, (VALUES ('data-dmid'), ('data-qa-block')) attributes(attribute)
)
SELECT source, kind, attribute, marker, count(*) AS n_pages, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM sightings
GROUP BY ALL
