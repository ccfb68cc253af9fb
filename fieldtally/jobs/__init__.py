"""Batch jobs that read the input tables and persist their results."""
