"""Reusable DataFrame operators: cleaning, row rules, deduplication, joins, merges, profiling."""
