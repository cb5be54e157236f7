"""Batch jobs that chain operators and write their tables and exports to an output directory."""
