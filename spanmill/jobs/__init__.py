"""Batch jobs that maintain tables and can be rerun after a failure."""
