"""Read input tables from files or from the catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.periods import DateRange, timestamp_literal
from tillmark.sources.schemas import SCHEMAS, SourceError, validate_schema
from tillmark.sources.statistics import ROWS_PER_TASK, TableStatistics

CATALOG_FORMAT = "table"
RECEIPT_TABLES = ("receipt_lines", "receipt_headers")


@dataclass(frozen=True, eq=False)
class Sources:
    """Input tables by name, each loaded lazily and validated on first access.

    A location is a DataFrame, a path to files in ``source_format`` (Parquet, ORC or another
    self-describing format), or a catalog table name when ``source_format`` is ``"table"``.
    ``customer_id_countries`` lists the countries where analyses use the header's customer id as the household id;
    the report uses its country profiles instead. A join key with more than ``rows_per_task`` rows is
    split across multiple tasks.
    """

    spark: SparkSession
    locations: Mapping[str, str | DataFrame]
    source_format: str = "parquet"
    customer_id_countries: Sequence[str] = ("ESP",)
    rows_per_task: int = ROWS_PER_TASK
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _statistics: dict[str, TableStatistics] = field(
        default_factory=dict, init=False, repr=False
    )
    _pruned: dict[tuple, Sources] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, source_format: str = "parquet"
    ) -> Sources:
        """Create sources for tables stored as ``<folder>/<table>.<format>``."""
        return cls(
            spark,
            {table: f"{folder}/{table}.{source_format}" for table in SCHEMAS},
            source_format,
        )

    def replacing(self, **locations: str | DataFrame) -> Sources:
        """Return a copy with the given locations overridden. Statistics for the other tables are shared."""
        updated = replace(self, locations={**self.locations, **locations})
        updated._opened.update(
            {table: df for table, df in self._opened.items() if table not in locations}
        )
        updated._statistics.update(
            {
                table: self.statistics(table)
                for table in self.locations.keys() - locations
            }
        )
        return updated

    def loaded_before(self, cutoff: date) -> Sources:
        """Return a point-in-time view that excludes receipts loaded at or after ``cutoff``."""
        predicate = f"loaded_at < {timestamp_literal(cutoff)}"
        return self.replacing(
            **{table: self._open(table).filter(predicate) for table in RECEIPT_TABLES}
        )

    def pruned(
        self,
        countries: Sequence[str] | None = None,
        dates: DateRange | None = None,
        tables: Sequence[str] = RECEIPT_TABLES,
    ) -> Sources:
        """Return sources with ``tables`` pruned by country and month, where they have those partition columns.

        Repeating the call on this instance or its result returns the same object, so statistics are computed only once.
        """
        cache_key = (None if countries is None else tuple(countries), dates, *tables)
        if cache_key not in self._pruned:
            filters = (
                {}
                if countries is None
                else {"sale_country": F.col("sale_country").isin(list(countries))}
            )
            if dates:
                filters["sale_month"] = dates.contains("sale_month")
            pruned_dfs = {}
            for table in tables:
                for column in sorted(filters.keys() & set(self._open(table).columns)):
                    pruned_dfs[table] = pruned_dfs.get(table, self._open(table)).filter(
                        filters[column]
                    )
            result = self.replacing(**pruned_dfs) if pruned_dfs else self
            self._pruned[cache_key] = result._pruned[cache_key] = result
        return self._pruned[cache_key]

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns. Raises ``SourceError`` if it is missing or fails schema validation."""
        return self._open(table).selectExpr(*SCHEMAS[table].names)

    def statistics(self, table: str) -> TableStatistics:
        """Return a table's size and hot key statistics, computed once and reused across joins and batches."""
        return self._statistics.setdefault(
            table, TableStatistics(partial(self.read, table), self.rows_per_task)
        )

    def check(self, *tables: str) -> None:
        """Fail fast on errors that ``read`` would raise. Tables open in parallel, as each needs a file listing."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    self._open, [table for table in tables if table not in self._opened]
                )
            )

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("receipt_lines")

    @cached_property
    def headers(self) -> DataFrame:
        return self.read("receipt_headers")

    @cached_property
    def cards(self) -> DataFrame:
        return self.read("cards")

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("sites")

    @cached_property
    def stores(self) -> DataFrame:
        return self.read("stores")

    def _open(self, table: str) -> DataFrame:
        if table not in self._opened:
            try:
                raw_df = self._as_stored(table)
            except AnalysisException as error:
                raise SourceError(
                    f"{table} cannot be read: {error.getMessage()}"
                ) from error
            validate_schema(table, raw_df.schema)
            self._opened[table] = raw_df
        return self._opened[table]

    def _as_stored(self, table: str) -> DataFrame:
        if table not in self.locations:
            raise SourceError(f"{table} has no location")
        location = self.locations[table]
        if isinstance(location, DataFrame):
            return location
        if self.source_format == CATALOG_FORMAT:
            return self.spark.table(location)
        return self.spark.read.load(location, self.source_format)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder`` with its declared schema."""
    return Sources.in_folder(spark, folder).read(table)
