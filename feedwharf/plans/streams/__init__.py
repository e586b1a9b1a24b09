"""Jobs that replay stored tables into the streaming tables."""
