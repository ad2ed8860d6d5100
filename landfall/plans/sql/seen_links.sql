SELECT q.link_id, q.url, q.display_name,
       count(*) AS n_records, max(l.downloaded_at) AS last_downloaded_at
FROM (SELECT DISTINCT * FROM link_queue) q
JOIN file_ledger l ON l.url = q.url AND l.display_name IS NOT DISTINCT FROM q.display_name
GROUP BY ALL
