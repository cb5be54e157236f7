"""Readers and writers for input tables, scraped text, stored tables, exports and scratch space."""
