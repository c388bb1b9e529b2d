"""Batch jobs that take input and output paths, run operators and return a report."""
