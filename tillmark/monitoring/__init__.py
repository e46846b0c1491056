"""Analyses of the report job's operational metadata: table inventory, query logs and metrics."""
