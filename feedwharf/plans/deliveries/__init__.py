"""Jobs that analyze deliveries across all feeds."""
