"""Column functions: the legacy SQL dialect and preserved custom functions."""
