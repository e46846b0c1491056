"""Schema definitions, input table readers and output tables."""
