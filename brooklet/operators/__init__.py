"""Reusable DataFrame operators: cleaning, joins, ordered scans and quality rules."""
