WITH files AS (
    SELECT split_part(object_key, '/', 3) AS datasource,
           date_trunc('month', modified_at)::DATE AS run_month, octet_length(content) AS size
    FROM bronze_objects
    WHERE regexp_full_match(object_key, 'bronze/portal/[^/]+/[^/]+')
), calendar AS (
    SELECT datasource,
           unnest(generate_series(
               min(run_month), (SELECT max(run_month) FROM files), INTERVAL 1 MONTH
           ))::DATE AS run_month
    FROM files
    GROUP BY datasource
), months AS (
    SELECT datasource, run_month, count(size) AS n_files, coalesce(sum(size), 0)::BIGINT AS n_bytes
    FROM calendar
    LEFT JOIN files USING (datasource, run_month)
    GROUP BY ALL
)
SELECT *, (sum(n_files) OVER so_far)::BIGINT AS total_files,
       (sum(n_bytes) OVER so_far)::BIGINT AS total_bytes
FROM months
WINDOW so_far AS (PARTITION BY datasource ORDER BY run_month)
