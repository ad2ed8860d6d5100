WITH RECURSIVE hops AS (
    SELECT url, target_url FROM redirects
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC, hop_id DESC) = 1
), walks AS (
    SELECT url, [url] AS visited, target_url AS reached FROM hops
    UNION ALL
    SELECT w.url, list_append(w.visited, w.reached), h.target_url
    FROM walks w
    JOIN hops h ON h.url = w.reached
    WHERE len(w.visited) < 30 AND NOT list_contains(w.visited, w.reached)
), ends AS (
    SELECT *, CASE WHEN reached IS NULL THEN 'broken'
                   WHEN list_contains(visited, reached) THEN 'loop'
                   WHEN reached IN (SELECT url FROM hops) THEN 'too_long'
                   ELSE 'resolved' END AS outcome
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY len(visited) DESC) = 1
)
SELECT url, outcome, CASE WHEN outcome = 'resolved' THEN reached END AS final_url,
       len(visited)::INT AS n_hops
FROM ends
