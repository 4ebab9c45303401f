"""Tillhouse: load, publish, maintain and report on partitioned sales tables with PySpark."""

__version__ = "0.1.0"
