"""Data quality checks for incomplete, duplicate, late or anomalous report inputs."""
