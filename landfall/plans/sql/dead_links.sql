WITH attempts AS (
    SELECT url, fetched_at, status,
           status IS NOT DISTINCT FROM 200 AND content IS NOT NULL AS good,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS place
    FROM downloads
), marked AS (
    SELECT *,
           max(CASE WHEN good THEN place ELSE 0 END) OVER (PARTITION BY url) AS last_good_place,
           max(CASE WHEN good THEN fetched_at END) OVER (PARTITION BY url) AS last_good_at
    FROM attempts
)
SELECT url, count(*) AS n_failures, min(fetched_at) AS failing_since,
       last(status ORDER BY place) AS last_status, last_good_at,
       url IN (SELECT url FROM file_ledger WHERE url IS NOT NULL) AS recorded
FROM marked
WHERE place > last_good_place
GROUP BY url, last_good_at
