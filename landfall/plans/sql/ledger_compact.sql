SELECT *, count(*) OVER (PARTITION BY url) - 1 AS n_superseded
FROM file_ledger
WHERE url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url
    ORDER BY downloaded_at DESC NULLS LAST, filename DESC NULLS LAST, display_name DESC NULLS LAST,
             datasource DESC NULLS LAST, source DESC NULLS LAST
) = 1
