"""Structured Streaming jobs that process the available files in a folder and then stop.

Late rows are never dropped, so no job sets a watermark. State about files and links is stored in
tables, not in executor memory.
"""
