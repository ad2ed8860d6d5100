WITH failures AS (
    SELECT url, fetched_at, response_id, status,
           lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS previous_at
    FROM downloads
    WHERE status IS DISTINCT FROM 200 OR content IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (fetched_at >= previous_at + INTERVAL 120 SECOND)
                  OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS burst
    FROM failures
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failures,
       last(status ORDER BY fetched_at, response_id) AS last_status, count(*) >= 3 AS exhausted
FROM numbered
GROUP BY url, burst
