"""Reusable DataFrame operators: windows, chunked scans, joins, feature encoding, pattern matching."""
