"""Reading landed tables, landing raw files in bronze, and writing tables."""
