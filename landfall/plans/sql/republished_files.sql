WITH responses AS (
    SELECT d.*, recorded_at
    FROM downloads d
    JOIN (SELECT url, max(downloaded_at) AS recorded_at FROM file_ledger GROUP BY url) USING (url)
    WHERE status = 200 AND content IS NOT NULL
), earlier AS (
    SELECT * FROM responses WHERE fetched_at <= recorded_at
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), latest AS (
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT url, earlier.recorded_at,
       earlier.response_id AS old_response_id, latest.response_id AS new_response_id,
       octet_length(earlier.content) AS old_bytes, octet_length(latest.content) AS new_bytes
FROM earlier
JOIN latest USING (url)
WHERE earlier.content <> latest.content
