"""Household analytics: identity, purchase frequency, spend and retention.

Every analysis aggregates to household, household-day or household-month grain before applying a window
function. Each household then has at most one row per calendar day, regardless of its receipt count.
"""
