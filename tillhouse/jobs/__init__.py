"""Batch jobs that modify stored tables: loads, deletions, model maintenance and serving."""
