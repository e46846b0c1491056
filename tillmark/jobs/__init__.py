"""The report job: settings, staging, publishing and the command-line interface."""
