-- uses: url_worklist, detail_rows
WITH listed AS (SELECT source, url, count(*) AS n_listed FROM url_worklist GROUP BY ALL),
tried AS (
    SELECT source, regexp_replace(url, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS url,
        count(*) AS n, bool_or(succeeded) AS done
    FROM detail_rows
    GROUP BY 1, 2
)
SELECT source, url, if(n IS NULL, 'never_fetched', 'failed') AS reason, n_listed, coalesce(n, 0) AS n_attempts
FROM listed
LEFT JOIN tried USING (source, url)
WHERE done IS NOT TRUE
