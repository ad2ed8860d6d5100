WITH dated AS (
    SELECT url, response_id, fetched_at, status, date_trunc('month', fetched_at)::DATE AS run_month,
           status IS NOT DISTINCT FROM 200 AND content IS NOT NULL AS good
    FROM downloads
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY url, run_month ORDER BY fetched_at, response_id) AS place,
           count(*) OVER (PARTITION BY url, run_month) AS n_responses
    FROM dated
)
SELECT url, run_month,
       CASE WHEN good THEN 'ok' WHEN place = 3 THEN 'exhausted' ELSE 'unfinished' END AS outcome,
       place::INT AS attempt, response_id, status, n_responses
FROM numbered
WHERE place <= 3
QUALIFY row_number() OVER (
    PARTITION BY url, run_month ORDER BY good DESC, CASE WHEN good THEN place ELSE -place END
) = 1
