"""Analyses of store and banner performance, and of shopper overlap between sites."""
