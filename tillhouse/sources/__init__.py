"""Readers and writers for CSV deliveries, partitioned folders and the input datasets."""
