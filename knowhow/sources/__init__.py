"""Reading the raw site tables and storing derived tables."""
