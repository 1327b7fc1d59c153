"""Jobs that parse raw exports into typed tables for reconciliation."""
