"""Small metadata records, such as commit state, persisted on shared storage between runs.

Each record is an immutable JSON file. Writes are atomic: the file is written to a temporary path and renamed
once complete. No catalog is involved.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillmark.workspace import list_folder, path_exists, resolve_path

_RECORD_SUFFIX = ".json"

# Paths of the records written by this application. It may delete only these.
_owned_paths: set[str] = set()


@dataclass(frozen=True, eq=False)
class RecordStore:
    """A store of JSON records in a single folder, which need not exist yet."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return path_exists(self.spark, self._path(name))

    def names(self) -> list[str]:
        """Return all record names in ascending order."""
        return [
            file.removesuffix(_RECORD_SUFFIX)
            for file in list_folder(self.spark, self.folder)
            if file.endswith(_RECORD_SUFFIX)
        ]

    def read(self, name: str) -> dict[str, Any]:
        file_system, path = resolve_path(self.spark, self._path(name))
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, record: Mapping[str, Any]) -> None:
        """Write a record, serializing dates and times as ISO 8601. Raises ``FileExistsError`` if it already exists."""
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        file_system, path = resolve_path(self.spark, temp_path)
        stream = file_system.create(path, False)
        try:
            stream.write(
                json.dumps(record, default=lambda value: value.isoformat()).encode()
            )
        finally:
            stream.close()
        try:
            self._name(temp_path, name)
        except FileExistsError:
            file_system.delete(path, False)
            raise
        _owned_paths.add(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename a record to mark a state transition."""
        self._name(self._path(name), new_name)
        _owned_paths.discard(self._path(name))

    def discard(self, name: str) -> None:
        """Delete a record if this application wrote it; otherwise do nothing."""
        if self._path(name) in _owned_paths:
            file_system, path = resolve_path(self.spark, self._path(name))
            file_system.delete(path, False)
            _owned_paths.discard(self._path(name))

    def _name(self, source: str, name: str) -> None:
        file_system, target = resolve_path(self.spark, self._path(name))
        if name in self or not file_system.rename(
            resolve_path(self.spark, source)[1], target
        ):
            raise (
                FileExistsError(target.toString())
                if name in self
                else OSError(f"{source} cannot be renamed")
            )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}{_RECORD_SUFFIX}"
