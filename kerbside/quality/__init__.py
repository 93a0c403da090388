"""Data quality checks for deliveries: upload validation, row-level audits and column profiling."""
