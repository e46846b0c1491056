"""Reusable DataFrame operators that are robust to data skew."""
