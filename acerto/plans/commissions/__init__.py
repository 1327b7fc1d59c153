"""Jobs that analyze marketplace commissions."""
