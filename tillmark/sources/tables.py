"""Catalog tables with create, append, overwrite, merge and delete operations.

Changes rewrite only the affected partitions, and every operation except ``append`` is idempotent.
Existing rows are replaced atomically through ``swaps``: if the writer crashes at any step, ``read``
sees either all of the change or none of it, and the next write completes a committed change. Empty
partitions are written directly. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillmark.functions.columns import any_of
from tillmark.operators.joins import split_by_keys
from tillmark.session import session_setting, concurrent_partition_writes
from tillmark.sources.records import RecordStore
from tillmark.sources.swaps import PartitionSwap, PartitionSwapLog
from tillmark.workspace import cached, path_exists

Transform = Callable[[DataFrame], DataFrame]
Combine = Callable[[DataFrame, DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_KEY = "schema"

logger = logging.getLogger(__name__)


class WriteMode(Enum):
    """Behavior of ``Table.save`` when the table already exists."""

    REPLACE = "overwrite"
    APPEND = "append"
    REFUSE = "errorifexists"


@dataclass(frozen=True, eq=False)
class Table:
    """A catalog table and its layout.

    Attributes:
        name: ``database.table`` or ``catalog.database.table``.
        partition_by: Low-cardinality partition columns, such as month; their values are collected to the driver.
        sort_by: Sort order of the rows within each file.
        location: Path of an external table. If unset, files are stored in the database's folder.
        small_partitions: Write one file per partition. Otherwise large partitions are split
            across multiple tasks and files.
    """

    spark: SparkSession
    name: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    description: str = ""
    location: str | None = None
    file_format: str = "parquet"
    small_partitions: bool = False

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> None:
        """Create the database and table if missing; otherwise validate the table's columns and partitioning."""
        if self.exists():
            self._check_layout(schema)
            return
        self._create_database()
        clauses = [
            f"USING `{self.file_format}`",
            "OPTIONS (partitionOverwriteMode 'dynamic')",
            "COMMENT :description",
        ]
        sql_args = {"name": self.name, "description": self.description}
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if self.location:
            clauses.append("LOCATION :location")
            sql_args["location"] = self.location
        columns_ddl = schema.toNullable().toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) {' '.join(clauses)}",
            sql_args,
        )
        if self.partition_by and self.location:
            if _SCHEMA_KEY not in self._layout:
                self._layout.add(_SCHEMA_KEY, schema.jsonValue())
            if path_exists(self.spark, self.location):
                self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        """Return the current rows, including writes from other sessions and committed but unapplied swaps.

        A partitioned external table is re-registered from its location if it is missing from the catalog.
        """
        df = None
        for swap in self._swaps.pending():
            if swap.is_whole:
                df = swap.rows.select(
                    *swap.rows.drop(*self.partition_by).columns, *self.partition_by
                )
            else:
                df = self._read_files() if df is None else df
                is_replaced = build_partition_filter(
                    [*swap.filled, *swap.emptied], self.partition_by
                ).eqNullSafe(True)
                df = df.where(~is_replaced).union(swap.rows.select(*df.columns))
        return self._read_files() if df is None else df

    def partitions(self) -> list[Row]:
        """Return the partitions registered in the catalog, without opening any files."""
        schema = self.spark.table(self.name).select(*self.partition_by).schema
        make_partition = Row(*self.partition_by)
        arrow_types = [to_arrow_type(field.dataType) for field in schema]

        def parse_value(segment: str, arrow_type: pa.DataType) -> object:
            raw_value = unquote(segment.partition("=")[2])
            return (
                None
                if raw_value == _NULL_PARTITION
                else pa.scalar(raw_value).cast(arrow_type).as_py()
            )

        partition_paths = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        return [
            make_partition(*map(parse_value, path.split("/"), arrow_types))
            for (path,) in partition_paths
        ]

    def beside(self, suffix: str) -> str:
        """Return a sibling path of the table's folder, which any process that can locate the table can also find."""
        return f"{self._folder}.{suffix}"

    def recover(self) -> None:
        """Apply swaps left pending by a crashed writer. Runs before every write and needs no source data."""
        for swap in self._swaps.pending():
            self._apply(swap)
            logger.warning(
                "Completed an interrupted write to %s; nothing needs %s now",
                self.name,
                swap.folder,
            )

    def leftovers(self) -> list[str]:
        """Return staging folders orphaned by crashed writers. They are never read; cleanup is left to the storage admin."""
        return self._swaps.leftovers()

    def save(
        self,
        df: DataFrame,
        mode: WriteMode = WriteMode.REPLACE,
        is_arranged: bool = False,
    ) -> None:
        """Save ``df`` to the table, creating the table from its schema if missing.

        An overwrite may read from the table itself, and a failed one preserves the old table. If the first save of
        a managed table fails or crashes, it is safe to retry. Set ``is_arranged`` if ``df`` is already clustered by
        partition, as rows read from the table are, to skip the shuffle and let each task write its own files.
        """
        df = df if is_arranged and not self.small_partitions else self._arranged(df)
        if self.location and mode is WriteMode.REPLACE:
            self._refuse_to_empty_location()
            self.create(df.schema)
        self.recover()
        if not self.location and not self.exists():
            self._save_first(df, mode)
            return
        if mode is WriteMode.REPLACE:
            self._swap(
                df, self.partitions() if self.partition_by else [], is_whole=True
            )
            return
        self._create_database()
        writer = self._sorted(df).write.format(self.file_format).mode(mode.value)
        if self.location:
            writer = writer.option("path", self.location)
        writer.saveAsTable(self.name, partitionBy=list(self.partition_by) or None)

    def append(self, df: DataFrame) -> None:
        """Append rows to the existing table, matching columns by name. See ``AppendOnlyTable`` for exactly-once appends."""
        self.recover()
        self._insert(self._arranged(df), overwrite=False)

    def append_new(
        self,
        df: DataFrame,
        existing_partitions: Sequence[Row] | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Deduplicate ``df`` and append the rows that are not already in the existing table.

        Only the partitions in ``df`` are read, and only existing rows that could be duplicates are shuffled. A caller
        that has cached ``df`` may pass those of its partitions that already exist as ``existing_partitions``; no others
        are scanned. Existing rows are looked up by ``keys`` (all columns by default) and then compared in full.
        """
        if existing_partitions is None:
            with cached(df):
                if affected_partitions := self._partitions_of(df):
                    self.append_new(df, affected_partitions, keys)
            return
        combined_df = df.withColumn("_stored", F.lit(False))
        if existing_partitions:
            overlapping_df = df.where(
                build_partition_filter(existing_partitions, self.partition_by[:1])
            )
            existing_df, _ = split_by_keys(
                self._read_partitions(existing_partitions),
                overlapping_df,
                keys or df.columns,
            )
            combined_df = combined_df.unionByName(
                existing_df.withColumn("_stored", F.lit(True))
            )
        self.append(
            combined_df.groupBy(*df.columns)
            .agg(F.bool_or("_stored").alias("_stored"))
            .where("NOT _stored")
        )

    def replace_partitions(self, df: DataFrame, within: Column | None = None) -> None:
        """Replace only the partitions present in ``df``. An empty DataFrame changes nothing.

        ``within`` is a predicate on the partition columns that filters ``df``. If no existing rows match it,
        the data is written directly, without staging.
        """
        within = F.lit(True) if within is None else within
        self.recover()
        if self.read().where(within).isEmpty():
            self.overwrite_partitions(self._arranged(df.where(within)))
        else:
            self._swap(self._arranged(df.where(within)))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Run Spark's dynamic partition overwrite without repartitioning ``df``. This is not crash-safe."""
        self._require_partitions()
        with session_setting(
            df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"
        ):
            self._insert(df, overwrite=True)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Transform,
        prepare: Transform | None = None,
    ) -> None:
        """Rewrite the partitions present in ``affected_df`` by applying ``transform`` to their existing rows.

        ``transform`` must not move a row to another non-empty partition. Its output is not reshuffled, so its tasks
        determine the file layout. ``prepare`` receives the staged rows and may change their layout, or raise to
        abort the rewrite and keep the existing rows.
        """
        affected_partitions = self._partitions_of(affected_df)
        self.recover()
        if affected_partitions:
            self._swap(
                transform(self._read_partitions(affected_partitions)),
                affected_partitions,
                prepare=prepare,
            )

    def merge(
        self, changes_df: DataFrame, combine: Combine, keys: Sequence[str] = ()
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``combine(existing_df, changes_df)``.

        ``combine`` must return at least one row per partition. If ``keys`` is given, only existing rows with matching
        keys are passed to it; the rest are copied without a shuffle. The first merge creates the table with the
        schema of ``changes_df``.
        """
        if not self.exists():
            self.create(changes_df.schema)
        with cached(changes_df):
            self.merge_into(self._partitions_of(changes_df), changes_df, combine, keys)

    def merge_into(
        self,
        affected_partitions: Sequence[Row],
        changes_df: DataFrame,
        combine: Combine,
        keys: Sequence[str],
    ) -> None:
        """Like ``merge``, for callers that have cached ``changes_df`` and know exactly which partitions it affects."""
        self.recover()
        if not affected_partitions:
            return
        existing_df = self._read_partitions(affected_partitions)
        if existing_df.isEmpty():
            self.overwrite_partitions(
                self._arranged(combine(changes_df.limit(0), changes_df))
            )
        else:
            matched_df, unmatched_df = (
                split_by_keys(existing_df, changes_df, keys)
                if keys
                else (existing_df, existing_df.limit(0))
            )
            self._swap(
                unmatched_df.unionByName(
                    self._arranged(combine(matched_df, changes_df))
                ),
                filled=affected_partitions,
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same keys. The keys must determine the partition."""

        def replace_matching_rows(
            existing_df: DataFrame, changes_df: DataFrame
        ) -> DataFrame:
            join_condition = F.expr(
                " AND ".join(f"stored.{key} <=> changes.{key}" for key in keys)
            )
            return (
                existing_df.alias("stored")
                .join(changes_df.alias("changes"), join_condition, "left_anti")
                .unionByName(changes_df)
            )

        self.merge(df, replace_matching_rows, () if self.small_partitions else keys)

    def delete(self, condition: Column) -> int:
        """Delete the rows matching ``condition`` and return the number deleted.

        Rows where it evaluates to null are kept. Partitions left empty are dropped. The remaining rows are already
        clustered by partition, so they are copied without a shuffle unless ``small_partitions`` is set.
        """
        self._require_partitions()
        self.recover()
        partition_counts = (
            self.read().where(condition).groupBy(*self.partition_by).count().collect()
        )
        if partition_counts:
            remaining_df = self._read_partitions(partition_counts).where(
                ~condition.eqNullSafe(True)
            )
            self._swap(
                self._arranged(remaining_df) if self.small_partitions else remaining_df,
                partition_counts,
            )
        return sum(row[-1] for row in partition_counts)

    def _save_first(self, df: DataFrame, mode: WriteMode) -> None:
        """Write a new managed table. Only ``REPLACE`` skips staging, because only its retry overwrites a partial write."""
        if mode is not WriteMode.REPLACE:
            self._swap(df, is_whole=True)
            return
        self.create(df.schema)
        try:
            self._insert(df, overwrite=False)
        except Exception:
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": self.name})
            raise

    def _swap(
        self,
        df: DataFrame,
        replaced: Sequence[Row] = (),
        filled: Sequence[Row] = (),
        is_whole: bool = False,
        prepare: Transform | None = None,
    ) -> None:
        """Swap in ``df`` for the ``replaced`` partitions and those it contains. Pass the latter as ``filled`` if known."""
        if self.location or not is_whole:
            df = self._conformed(df)
        staging_folder = self._swaps.new_folder()
        make_partition = Row(*self.partition_by)
        with staging_folder.removed_on_error():
            staged_df = staging_folder.store(df)
            prepared_df = prepare(staged_df) if prepare else staged_df
            if not filled and (self.partition_by or not is_whole):
                filled = self._partitions_of(staged_df)
        old_partitions, new_partitions = (
            {make_partition(*row[: len(make_partition)]) for row in rows}
            for rows in (replaced, filled)
        )
        swap = PartitionSwap(
            staging_folder.path,
            staged_df,
            list(new_partitions),
            list(old_partitions - new_partitions),
            is_whole,
        )
        self._swaps.commit(swap)
        self._apply(replace(swap, rows=prepared_df))
        staging_folder.remove()

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's types. Incompatible data must fail now, since a commit cannot be rolled back."""
        table_schema = self.spark.table(self.name).schema
        table_columns = {name.lower() for name in table_schema.names}
        schema = StructType(
            [
                *table_schema,
                *(
                    field
                    for field in df.schema
                    if field.name.lower() not in table_columns
                ),
            ]
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names)).to(schema)

    def _apply(self, swap: PartitionSwap) -> None:
        if swap.is_whole and not self.location:
            # Create the table first: Spark would write files before registering it, then reject a partial folder on retry.
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": self.name}
            )
            self.create(swap.rows.schema)
            self._insert(swap.rows, overwrite=False)
        else:
            self._refuse_to_empty_location()
            self.overwrite_partitions(swap.rows)
            for partition in swap.emptied and set(swap.emptied) & set(
                self.partitions()
            ):
                self._drop_partition(partition)
        self._swaps.mark_applied(swap)

    def _refuse_to_empty_location(self) -> None:
        if not self.partition_by:
            raise ValueError(
                f"Replacing {self.name} would empty {self.location}, whatever else that folder holds"
            )

    def _read_files(self) -> DataFrame:
        if self.location and not self.exists() and _SCHEMA_KEY in self._layout:
            self.create(StructType.fromJson(self._layout.read(_SCHEMA_KEY)))
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @property
    def _layout(self) -> RecordStore:
        return RecordStore(self.spark, self.beside("layout"))

    @property
    def _swaps(self) -> PartitionSwapLog:
        return PartitionSwapLog(self.spark, self.beside("swaps"))

    @cached_property
    def _folder(self) -> str:
        if self.location:
            return self.location.rstrip("/")
        self._create_database()
        database, _, table = self.name.rpartition(".")
        database_uri = self.spark.catalog.getDatabase(
            database or self.spark.catalog.currentDatabase()
        ).locationUri
        return f"{database_uri}/{table.lower()}"

    def _create_database(self) -> None:
        database = self.name.rpartition(".")[0]
        if database and not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
            )

    def _check_layout(self, schema: StructType) -> None:
        """Validate partitioning and column names. Overwriting with mismatched partitioning would delete unrelated rows."""
        describe_rows = self.spark.sql(
            "DESCRIBE TABLE IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        columns = [name.lower() for name in self.spark.table(self.name).columns]
        partition_columns = [
            row[0].lower()
            for row in describe_rows[len(columns) :]
            if row[0].lower() in columns
        ]
        if partition_columns != [name.lower() for name in self.partition_by]:
            raise ValueError(
                f"{self.name} is partitioned by {partition_columns}, not by {list(self.partition_by)}"
            )
        mismatched_columns = set(columns) ^ {name.lower() for name in schema.names}
        if mismatched_columns:
            raise ValueError(
                f"{self.name} differs from its declared schema in {sorted(mismatched_columns)}"
            )

    def _require_partitions(self) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.name} must be partitioned to be changed in place")

    def _partitions_of(self, df: DataFrame) -> list[Row]:
        self._require_partitions()
        return df.select(*self.partition_by).distinct().collect()

    def _read_partitions(self, partitions: Sequence[Row]) -> DataFrame:
        return self.read().where(build_partition_filter(partitions, self.partition_by))

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.partition_by and self.small_partitions:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.selectExpr(
            *(f"`{name}`" for name in self.spark.table(self.name).columns)
        )
        with (
            nullcontext()
            if self.sort_by
            else concurrent_partition_writes(df.sparkSession)
        ):
            self._sorted(aligned_df).write.insertInto(self.name, overwrite)

    def _drop_partition(self, partition: Row) -> None:
        spec = ", ".join(
            f"{column} = :value_{index}"
            for index, column in enumerate(self.partition_by)
        )
        sql_args = {
            f"value_{index}": partition[column]
            for index, column in enumerate(self.partition_by)
        }
        sql_args["name"] = self.name
        if self.location:
            # Dropping an external table's partition removes only its metadata, so clear the data first.
            nulls = ", ".join(
                "NULL" for _ in self.read().drop(*self.partition_by).columns
            )
            self.spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({spec}) SELECT {nulls} LIMIT 0",
                sql_args,
            )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS PARTITION ({spec})", sql_args
        )


def build_partition_filter(partitions: Sequence[Row], columns: Sequence[str]) -> Column:
    """Build a predicate matching exactly these partitions, including nulls. The highest-cardinality column uses ``IN``."""
    name, *remaining_columns = sorted(
        columns, key=lambda name: len({partition[name] for partition in partitions})
    )
    column = F.col(name)
    values = {partition[name] for partition in partitions}
    if remaining_columns:
        return any_of(
            column.eqNullSafe(value)
            & build_partition_filter(
                [row for row in partitions if row[name] == value], remaining_columns
            )
            for value in values
        )
    in_predicate = column.isin(sorted(values - {None}))
    return in_predicate | column.isNull() if None in values else in_predicate
