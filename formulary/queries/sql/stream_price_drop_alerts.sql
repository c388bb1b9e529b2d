-- uses: observations
SELECT
    source,
    url,
    drop_date,
    lag(drop_date) OVER offer AS previous_drop,
    lag(price_eur) OVER offer AS old_price,
    price_eur AS new_price,
    100 * (1 - new_price / old_price) AS drop_percent
FROM observations
WHERE price_eur > 0
WINDOW offer AS (PARTITION BY source, url ORDER BY drop_date)
QUALIFY 10 * new_price::VARCHAR::DECIMAL(30, 12) <= 9 * old_price::VARCHAR::DECIMAL(30, 12)
