"""Joins and window functions that stay parallel under heavy key skew."""
