SELECT q.link_id, q.url, d.response_id IS NOT NULL AS on_time, d.response_id, d.fetched_at
FROM link_queue q
LEFT JOIN (SELECT * FROM downloads WHERE status = 200 AND content IS NOT NULL) d
       ON d.url = q.url AND d.fetched_at BETWEEN q.queued_at AND q.queued_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY q.link_id ORDER BY d.fetched_at, d.response_id) = 1
