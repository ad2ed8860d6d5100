"""Runtime utilities for all jobs: shared scratch storage and reliable size statistics."""
