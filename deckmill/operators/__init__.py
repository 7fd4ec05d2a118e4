"""Generic DataFrame operators that take column names and have no tournament-specific logic."""
