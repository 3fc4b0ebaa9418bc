"""Batch jobs that chain operators and publish their results as tables or files."""
