WITH winners AS (
    SELECT url, display_name, source, downloaded_at, filename, datasource
    FROM (SELECT DISTINCT * FROM ledger_updates)
    QUALIFY url IS NULL OR update_id = max(update_id) OVER (PARTITION BY url)
)
SELECT w.* FROM winners w LEFT JOIN file_ledger l ON l.url = w.url
UNION ALL
SELECT * FROM file_ledger ANTI JOIN winners USING (url)
