WITH RECURSIVE hops AS (
    SELECT url, target_url FROM redirects
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC, hop_id DESC) = 1
), walks AS (
    SELECT url, target_url AS final_url, 1 AS n_hops FROM hops
    UNION ALL
    SELECT w.url, h.target_url, w.n_hops + 1
    FROM walks w
    JOIN hops h ON h.url = w.final_url
    WHERE w.n_hops < 30
), recorded AS (
    SELECT url FROM file_ledger WHERE url IS NOT NULL
    UNION
    SELECT link FROM legacy_ledger WHERE link IS NOT NULL
)
SELECT url, link_id, final_url, n_hops
FROM walks
JOIN (SELECT url, min(link_id) AS link_id FROM link_queue GROUP BY url) USING (url)
WHERE final_url NOT IN (SELECT url FROM hops)
  AND final_url IN (SELECT url FROM recorded)
  AND url NOT IN (SELECT url FROM recorded)
