WITH attempts AS (
    SELECT CASE WHEN contains(url, '://')
                THEN split_part(substr(url, strpos(url, '://') + 3), '/', 1)
                ELSE '' END AS host,
           fetched_at::DATE AS fetch_day, status, octet_length(content) AS size,
           status IS NOT DISTINCT FROM 200 AND content IS NOT NULL AS good
    FROM downloads
)
SELECT host, fetch_day, count(*) AS n_attempts, count(*) FILTER (NOT good) AS n_failed,
       count(*) FILTER (status IS NULL) AS n_unanswered,
       coalesce(sum(size) FILTER (good), 0)::BIGINT AS good_bytes
FROM attempts
GROUP BY host, fetch_day
