"""Jobs that export reconciled rows and ledgers for the finance team."""
