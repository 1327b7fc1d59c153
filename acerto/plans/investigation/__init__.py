"""Jobs that extract the rows behind a discrepancy for manual investigation."""
