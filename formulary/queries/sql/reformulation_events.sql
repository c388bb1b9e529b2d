-- uses: observations, text_ingredients
WITH lists AS (SELECT text, list(ingredient ORDER BY position) AS names FROM text_ingredients GROUP BY text),
compared AS (
    SELECT source, url, drop_date, names, lag(drop_date) OVER offer AS previous_drop, lag(names) OVER offer AS earlier
    FROM observations JOIN lists ON text = ingredients
    WINDOW offer AS (PARTITION BY source, url ORDER BY drop_date)
)
SELECT
    source,
    url,
    drop_date,
    previous_drop,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(earlier, name)], '|'), '') AS added,
    coalesce(array_to_string([name FOR name IN earlier IF NOT list_contains(names, name)], '|'), '') AS removed,
    [name FOR name IN names IF list_contains(earlier, name)]
        <> [name FOR name IN earlier IF list_contains(names, name)] AS reordered
FROM compared
WHERE names <> earlier
