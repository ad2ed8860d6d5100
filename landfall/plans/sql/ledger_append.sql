SELECT * FROM file_ledger
UNION ALL BY NAME
SELECT * EXCLUDE (update_id) FROM (SELECT DISTINCT * FROM ledger_updates)
