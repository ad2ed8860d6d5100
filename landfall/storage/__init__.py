"""Storage for job outputs: the ledger, the bronze store and the quarantine."""
