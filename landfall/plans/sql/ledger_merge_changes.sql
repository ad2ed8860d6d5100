WITH winners AS (
    SELECT * FROM ledger_updates WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY update_id DESC) = 1
), compared AS (
    SELECT w.url, count(*) AS n_matched,
           list_sort(list_distinct(flatten(list([
               CASE WHEN l.datasource IS DISTINCT FROM w.datasource THEN 'datasource' END,
               CASE WHEN l.display_name IS DISTINCT FROM w.display_name THEN 'display_name' END,
               CASE WHEN l.downloaded_at IS DISTINCT FROM w.downloaded_at THEN 'downloaded_at' END,
               CASE WHEN l.filename IS DISTINCT FROM w.filename THEN 'filename' END,
               CASE WHEN l.source IS DISTINCT FROM w.source THEN 'source' END
           ])))) AS changed_columns
    FROM winners w
    JOIN file_ledger l ON l.url = w.url
    GROUP BY w.url
)
SELECT url, update_id,
       CASE WHEN c.n_matched IS NULL THEN 'insert'
            WHEN len(c.changed_columns) > 0 THEN 'update'
            ELSE 'unchanged' END AS action,
       coalesce(c.n_matched, 0) AS n_matched, coalesce(c.changed_columns, []) AS changed_columns
FROM winners
LEFT JOIN compared c USING (url)
