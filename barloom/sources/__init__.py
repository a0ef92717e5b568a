"""Readers for landed vendor data and table storage for job outputs."""
