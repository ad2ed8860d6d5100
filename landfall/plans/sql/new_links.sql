SELECT min(link_id) AS link_id, url, display_name, arg_min(datasource, link_id) AS datasource
FROM link_queue q
WHERE NOT EXISTS (
    SELECT 1 FROM file_ledger l
    WHERE l.url = q.url AND l.display_name IS NOT DISTINCT FROM q.display_name
)
GROUP BY url, display_name
