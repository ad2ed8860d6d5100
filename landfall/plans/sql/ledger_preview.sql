SELECT (row_number() OVER (
           ORDER BY downloaded_at DESC NULLS LAST, url NULLS LAST, filename NULLS LAST,
                    display_name NULLS LAST, datasource NULLS LAST, source NULLS LAST
       ))::INT AS row_no, *
FROM file_ledger
QUALIFY row_no <= 20
