SELECT DISTINCT
    link_id,
    CASE WHEN contains(url, '.csv') THEN 'csv'
         WHEN contains(url, '.zip') THEN 'zip'
         ELSE 'unsupported' END AS file_format,
    string_split(url, '/')[-1] AS filename,
    CASE WHEN contains(url, '.csv')
         THEN 'bronze/portal/' || datasource || '/' || string_split(url, '/')[-1] END AS object_key
FROM link_queue
