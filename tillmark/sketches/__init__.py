"""Approximate metrics from bounded-size sketches, for previews that do not need exact results."""
