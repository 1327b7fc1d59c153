"""Sources: export file layouts, row-level tables, and archives of delivered CSV files."""
