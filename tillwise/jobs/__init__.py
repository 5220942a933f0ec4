"""Idempotent batch jobs that write their results. Each is safe to interrupt and rerun."""
