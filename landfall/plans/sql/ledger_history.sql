WITH states AS (
    SELECT url, downloaded_at, display_name, datasource
    FROM (SELECT * FROM file_ledger UNION ALL BY NAME SELECT * FROM ledger_updates)
    WHERE url IS NOT NULL AND downloaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY url, downloaded_at
        ORDER BY display_name DESC NULLS LAST, datasource DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY url ORDER BY downloaded_at)
    QUALIFY row_number() OVER in_time = 1
         OR display_name IS DISTINCT FROM lag(display_name) OVER in_time
         OR datasource IS DISTINCT FROM lag(datasource) OVER in_time
)
SELECT url, (row_number() OVER periods)::INT AS version, display_name, datasource,
       downloaded_at AS valid_from, lead(downloaded_at) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY url ORDER BY downloaded_at)
