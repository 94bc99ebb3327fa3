"""Batch jobs that read input files and update the warehouse tables.

Every job except the append-only bulk load is idempotent and can be rerun after an interruption at any point.
"""
