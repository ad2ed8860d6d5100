SELECT sha256(content) AS sha256, octet_length(content) AS n_bytes, count(*) AS n_objects,
       min(object_key) AS first_key, (count(*) - 1) * octet_length(content) AS wasted_bytes
FROM bronze_objects
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) > 1
