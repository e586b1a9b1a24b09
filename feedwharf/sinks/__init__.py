"""Writers for files, relational tables, quarantine tables and versioned tables."""
