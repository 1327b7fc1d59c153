"""Jobs that train models on orders present in both the ERP and a ledger."""
