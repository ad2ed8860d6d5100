SELECT url, display_name, source, downloaded_at, filename, datasource, update_id
FROM ledger_updates
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY downloaded_at DESC NULLS LAST, update_id DESC
) = 1
