SELECT url, link_id, display_name, datasource, count(*) OVER (PARTITION BY url) AS n_links
FROM (SELECT DISTINCT * FROM link_queue) q
WHERE NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.url = q.url)
  AND NOT EXISTS (SELECT 1 FROM legacy_ledger l WHERE l.link = q.url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY link_id) = 1
