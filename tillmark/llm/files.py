"""Access to shared storage from inside a task, where Spark's readers and writers are unavailable."""

from __future__ import annotations

import os

from pyarrow import fs

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(location: str) -> str:
    """Convert a Hadoop URI or local path to the form PyArrow expects."""
    scheme, separator, rest = location.partition(":/")
    return (
        _ARROW_SCHEMES.get(scheme, scheme) + separator + rest
        if separator
        else os.path.abspath(location)
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem for a location and the path within it."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))
