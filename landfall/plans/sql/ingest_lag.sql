WITH queued AS (
    SELECT datasource, url, min(queued_at) AS started FROM link_queue GROUP BY ALL
), records AS (
    SELECT url, downloaded_at FROM file_ledger UNION SELECT url, downloaded_at FROM ledger_updates
), waits AS (
    SELECT datasource, started, (epoch_us(min(downloaded_at)) - epoch_us(started)) / 1e6 AS lag_s
    FROM queued q
    LEFT JOIN records r ON r.url = q.url AND r.downloaded_at >= q.started
    GROUP BY datasource, q.url, started
)
SELECT datasource, count(*) AS n_urls, count(*) FILTER (lag_s IS NULL) AS n_waiting,
       min(started) FILTER (lag_s IS NULL) AS oldest_waiting_at,
       median(lag_s) AS median_lag_s, max(lag_s) AS max_lag_s
FROM waits
GROUP BY datasource
