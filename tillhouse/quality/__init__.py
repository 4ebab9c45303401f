"""Data quality checks and repairs for input data."""
