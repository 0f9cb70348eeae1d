"""Extracts, marts and the load jobs that chain them."""
