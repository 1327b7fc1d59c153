"""Jobs that report marketplace payments and outstanding receivables."""
