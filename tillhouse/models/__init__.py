"""Lightweight statistical models of sales data, fitted with Spark aggregations."""
