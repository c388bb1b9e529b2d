-- uses: observations
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source, url ORDER BY drop_date)
            - row_number() OVER (PARTITION BY source, url, price_eur ORDER BY drop_date) AS run
    FROM observations
    WHERE price_eur > 0
)
SELECT
    source,
    url,
    min(drop_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY source, url ORDER BY valid_from) AS valid_to,
    price_eur,
    count(*)::INT AS n_drops
FROM runs
GROUP BY source, url, price_eur, run
