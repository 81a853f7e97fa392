"""Generic DataFrame operators that take column names and contain no film-specific logic."""
