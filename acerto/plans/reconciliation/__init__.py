"""Jobs that reconcile invoices against marketplace ledgers and summarise the results."""
