"""Ingestion of the two receipt feeds into partitioned tables, with invalid rows quarantined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.periods import truncate_to_month
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY
from tillmark.sources.tables import Table
from tillmark.workspace import create_scratch_database

LOADED_OUTCOME = "loaded"

# For each feed, the quarantine reasons in priority order, mapped to the columns that must be non-null.
REQUIRED_COLUMNS = {
    "receipt_lines": {
        "null_key": RECEIPT_KEY,
        "null_amount": ["sal_amt_wtax", "euro_rate"],
    },
    "receipt_headers": {"null_key": RECEIPT_KEY},
}


def load_feed(df: DataFrame, feed: str, table: Table, quarantine: Table) -> None:
    """Overwrite ``table`` with a feed's valid rows, and ``quarantine`` with the invalid rows and their ``outcome``.

    The table is partitioned by ``sale_month`` and ``sale_country``. The latter is a copy of
    ``country_key``, because partition values treat an empty string as null.
    """
    reasons = [
        F.when(~all_not_null(*columns), reason)
        for reason, columns in REQUIRED_COLUMNS[feed].items()
    ]
    classified_df = df.withColumn("outcome", F.coalesce(*reasons))
    valid_df = classified_df.filter("outcome IS NULL").drop("outcome")
    table.save(
        valid_df.withColumns(
            {"sale_month": truncate_to_month(), "sale_country": F.col("country_key")}
        )
    )
    quarantine.save(classified_df.filter("outcome IS NOT NULL"))


def load_feeds(sources: Sources, database: str) -> DataFrame:
    """Validate and load both feeds, then return the stored row counts per source, outcome, month and country."""
    sources.check(*REQUIRED_COLUMNS)
    outcome_dfs = []
    for feed in REQUIRED_COLUMNS:
        table = Table(
            sources.spark,
            f"{database}.{feed}",
            partition_by=("sale_month", "sale_country"),
        )
        quarantine = Table(sources.spark, f"{database}.{feed}_quarantine")
        load_feed(sources.read(feed), feed, table, quarantine)
        for df in (
            table.read().withColumn("outcome", F.lit(LOADED_OUTCOME)),
            quarantine.read(),
        ):
            labelled_df = df.withColumns(
                {"source": F.lit(feed), "sale_month": truncate_to_month()}
            )
            outcome_dfs.append(
                labelled_df.select("source", "outcome", "sale_month", "country_key")
            )
    combined_df = reduce(DataFrame.unionByName, outcome_dfs)
    return combined_df.groupBy(*combined_df.columns).agg(
        *aliased_columns(row_count="count(*)")
    )


def source_load_with_quarantine(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load both receipt feeds and return loaded and quarantined counts covering every input row."""
    return load_feeds(
        Sources.in_folder(spark, data_dir), database or create_scratch_database(spark)
    )
