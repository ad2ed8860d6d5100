"""Lightweight models trained on the ledger and the download log."""
