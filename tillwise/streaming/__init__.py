"""Structured Streaming jobs that incrementally update result tables.

Jobs never drop late data and do not depend on arrival order or micro-batch boundaries. Once all
input is processed, each result matches a batch computation over the same data.
"""
