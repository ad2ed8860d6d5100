WITH links AS (
    SELECT min(link_id) AS link_id, url, display_name FROM link_queue GROUP BY url, display_name
)
SELECT q.link_id, q.url, q.display_name,
       list_sort(list_distinct(list(l.display_name))) AS recorded_names,
       max(l.downloaded_at) AS last_downloaded_at
FROM links q
JOIN file_ledger l ON l.url = q.url
GROUP BY q.link_id, q.url, q.display_name
HAVING bool_and(l.display_name IS DISTINCT FROM q.display_name)
