SELECT split_part(object_key, '/', 3) AS datasource, split_part(object_key, '/', 4) AS filename,
       modified_at, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM bronze_objects
WHERE regexp_full_match(object_key, 'bronze/portal/[^/]+/[^/]+')
