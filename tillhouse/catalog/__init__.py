"""Databases, tables and partitions in the session's catalog."""
