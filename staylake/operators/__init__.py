"""Generic DataFrame operators: deduplication, joins and key checks."""
