WITH records AS (
    SELECT url, filename, date_trunc('month', downloaded_at)::DATE AS run_month
    FROM ledger_updates
    WHERE url IS NOT NULL AND downloaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_month ORDER BY update_id DESC) = 1
), versions AS (
    SELECT m.run_month, r.url, last(r.filename ORDER BY r.run_month) AS filename,
           min(r.run_month) AS inserted_in, max(r.run_month) AS written_in
    FROM (SELECT DISTINCT run_month FROM records) m
    JOIN records r ON r.run_month <= m.run_month
    GROUP BY m.run_month, r.url
)
SELECT (row_number() OVER (ORDER BY run_month))::INT AS version, run_month,
       count(*) FILTER (inserted_in = run_month) AS n_inserted,
       count(*) FILTER (inserted_in < run_month AND written_in = run_month) AS n_updated,
       count(*) AS n_rows, count(DISTINCT filename) AS n_filenames
FROM versions
GROUP BY run_month
