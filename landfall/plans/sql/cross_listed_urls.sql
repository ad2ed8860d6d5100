WITH links AS (
    SELECT *, EXISTS (
        SELECT 1 FROM file_ledger l WHERE l.url = q.url AND l.datasource = q.datasource
    ) AS recorded
    FROM link_queue q
)
SELECT url,
       list_sort(list_distinct(list(datasource))) AS queued_under,
       arg_min(datasource, link_id) AS first_datasource,
       list_sort(list_distinct(list(CASE WHEN NOT recorded THEN datasource END))) AS unrecorded_under
FROM links
GROUP BY url
HAVING count(DISTINCT datasource) > 1
