"""Readers and writers for Parquet inputs, CSV deliveries and versioned tables."""
