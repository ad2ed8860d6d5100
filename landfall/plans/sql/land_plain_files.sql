WITH latest AS (
    SELECT * FROM downloads
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), files AS (
    SELECT link_id, datasource, string_split(url, '/')[-1] AS filename, url, content
    FROM link_queue
    JOIN latest USING (url)
    WHERE contains(url, '.csv') AND status = 200 AND content IS NOT NULL
)
SELECT 'bronze/portal/' || datasource || '/' || filename AS object_key, datasource, filename, url,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM files
QUALIFY row_number() OVER (PARTITION BY datasource, filename ORDER BY link_id DESC) = 1
