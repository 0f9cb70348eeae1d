"""Keyed warehouse maintenance, snapshot tables and profiling operators."""
