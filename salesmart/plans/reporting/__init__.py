"""Reports on the warehouse and its source extracts."""
