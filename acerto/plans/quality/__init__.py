"""Data quality jobs that validate export rows before reconciliation."""
