"""End-to-end snapshot jobs, from CSV ingestion to published results."""
