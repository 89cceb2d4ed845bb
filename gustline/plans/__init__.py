"""Batch jobs that compose the operators and write to the store."""
