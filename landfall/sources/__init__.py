"""Readers for the input tables, the current ledger and store, and drop folders."""
