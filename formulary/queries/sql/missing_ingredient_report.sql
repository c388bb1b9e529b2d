-- uses: listing_rows, detail_rows, joined_bronze, text_ingredients
SELECT
    source,
    (SELECT count(*) FROM listing_rows l WHERE l.source = shops.source) AS n_listing_rows,
    (SELECT count(*) FROM detail_rows d WHERE d.source = shops.source) AS n_detail_rows,
    count(url) AS n_entries,
    count(url) FILTER (coalesce(trim(text, ' '), '') = '') AS n_missing,
    count(url) FILTER (trim(text, ' ') <> '' AND position IS NULL) AS n_no_tokens,
    count(position) AS n_products
FROM (VALUES ('premium'), ('budget')) shops(source)
LEFT JOIN joined_bronze USING (source)
LEFT JOIN (SELECT * FROM text_ingredients WHERE position = 1) USING (text)
GROUP BY source
