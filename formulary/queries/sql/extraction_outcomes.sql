-- uses: detail_rows
SELECT
    source,
    count(succeeded) AS n_total,
    count(*) FILTER (succeeded) AS n_ok,
    count(*) FILTER (NOT succeeded) AS n_failed
FROM (VALUES ('premium'), ('budget')) shops(source)
LEFT JOIN detail_rows USING (source)
GROUP BY source
