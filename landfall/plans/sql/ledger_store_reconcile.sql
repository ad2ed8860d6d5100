WITH recorded AS (
    SELECT 'bronze/portal/' || datasource || '/' || filename AS object_key,
           count(*) AS n_records, max(downloaded_at) AS last_downloaded_at
    FROM (
        SELECT datasource, filename, downloaded_at FROM file_ledger
        UNION ALL
        SELECT "database", file_name, downloaded_at FROM legacy_ledger
    )
    WHERE datasource <> '' AND filename <> ''
    GROUP BY ALL
)
SELECT object_key,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN r.n_records IS NULL THEN 'unrecorded'
            ELSE 'matched' END AS state,
       coalesce(r.n_records, 0) AS n_records, last_downloaded_at, octet_length(content) AS n_bytes
FROM recorded r
FULL JOIN bronze_objects USING (object_key)
