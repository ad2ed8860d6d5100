WITH typed AS (
    SELECT response_id, url,
           CASE WHEN contains(url, '.csv') THEN 'csv'
                WHEN contains(url, '.zip') THEN 'zip' END AS expected,
           -- The cast to text writes bytes outside printable ASCII as \xNN.
           CASE WHEN octet_length(content) = 0 THEN 'empty'
                WHEN regexp_matches(hex(content), '^504B(0304|0506)') THEN 'zip'
                WHEN starts_with(content::VARCHAR, '%PDF-') THEN 'pdf'
                WHEN regexp_matches(content::VARCHAR, '(?i)^( |\\x0[9AD])*(<!doctype html|<html)')
                    THEN 'html'
                ELSE 'csv' END AS detected,
           octet_length(content) AS n_bytes
    FROM downloads
    WHERE status = 200 AND content IS NOT NULL
)
SELECT * FROM typed WHERE expected <> detected
