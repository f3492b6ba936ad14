"""Generic DataFrame operators that take column names, code lists and thresholds as parameters."""
