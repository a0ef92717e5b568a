"""End-to-end jobs that validate input, write tables and report results."""
