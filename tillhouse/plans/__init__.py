"""Multi-step jobs that write directories and tables. All of them are safe to rerun."""
