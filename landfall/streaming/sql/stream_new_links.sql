SELECT url, display_name FROM link_queue
EXCEPT
SELECT url, display_name FROM file_ledger
