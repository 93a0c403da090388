"""Batch jobs that write tables: full loads, restartable loads, exports and incremental merges."""
