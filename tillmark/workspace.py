"""Scratch space on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.session import is_local_mode, session_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DATA_SUBFOLDER = "rows"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmark-"))
    return sc.getCheckpointDir()


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. The library only ever deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._folder = resolve_path(spark, self.path)
        self._file_system.mkdirs(self._folder)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not know the cluster's default file system."""
        return self._file_system.makeQualified(self._folder).toUri().toString()

    def __truediv__(self, child: str) -> str:
        return f"{self.path}/{child}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this folder as Parquet and read them back."""
        # Shuffle files would otherwise fill the executors' disks until the next garbage collection.
        with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(self / _DATA_SUBFOLDER, compression="zstd")
        return read_managed_folder(rows.sparkSession, self.path, rows.schema)

    def remove(self) -> None:
        self._file_system.delete(self._folder, True)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self.remove()
            raise


class ScratchFolder(ManagedFolder):
    """A temporary folder under the shared folder, deleted when the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_shared_folder(spark), "tillmark_")
        self._file_system.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Remove the folder now rather than at the end of the application."""
        super().remove()
        self._file_system.cancelDeleteOnExit(self._folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them back from shared storage.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return ScratchFolder(rows.sparkSession).store(rows)


class IntermediateTables:
    """Materialized tables that are deleted on release or when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows``, then release the ``replacing`` table, if given."""
        folder = ScratchFolder(rows.sparkSession)
        with folder.removed_on_error():
            materialized = folder.store(rows)
        self._folders[materialized] = folder
        self.release(replacing)
        return materialized

    def release(self, *tables: DataFrame | None) -> None:
        """Delete any of ``tables`` that this instance materialized. They must not be read afterwards."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in a scratch folder and return its name, for jobs with no target database."""
    folder = ScratchFolder(spark)
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :path",
        {"name": folder.name, "path": folder.path},
    )
    return folder.name


def read_managed_folder(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the rows that this or another application wrote to a ``ManagedFolder``."""
    return spark.read.schema(schema).parquet(f"{folder}/{_DATA_SUBFOLDER}")


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on HDFS, an object store or a local disk."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
