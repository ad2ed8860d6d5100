SELECT *, 'current' AS layout FROM file_ledger
UNION ALL
SELECT link, display_name, NULL, downloaded_at, file_name, "database", 'legacy' FROM legacy_ledger
