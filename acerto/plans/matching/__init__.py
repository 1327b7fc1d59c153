"""Jobs that match records without a common order number."""
