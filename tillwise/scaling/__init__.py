"""Joins, windows and quantiles that stay parallel under heavy key skew."""
