"""Jobs that ingest delivered files and report data quality issues."""
