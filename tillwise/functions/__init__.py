"""Shared column expressions, implemented entirely with Spark built-in functions."""
