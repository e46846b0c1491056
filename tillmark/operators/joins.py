"""Join strategies for a large fact table and a dimension of unknown size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.sources.statistics import ROWS_PER_TASK, TableStatistics

_MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_FILTER_WORD = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``. They are measured if need be."""
    return TableStatistics(lambda: df).fits_broadcast()


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fits: Callable[[], bool] | None = None,
    origin: TableStatistics | None = None,
) -> DataFrame:
    """Inner or left join to a dimension, broadcasting it if it fits and salting hot keys otherwise.

    To avoid measuring either side, pass ``fits``, which returns whether the dimension can be broadcast, and
    ``origin``, the statistics of the source table that the facts and their join keys come from.
    """
    if fits() if fits else fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    facts_to_join = facts.filter(all_not_null(*keys)) if how == "inner" else facts
    return salted_join(
        facts_to_join, dimension, keys, how, hot_keys=origin and origin.hot_keys(keys)
    )


def split_by_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows whose key hash occurs in ``batch`` (null keys included) and all other rows.

    The result does not depend on the batch size. If the batch's hashes can be broadcast, no existing row is
    shuffled. Otherwise, only the candidates from ``split_by_bloom_filter`` are shuffled for the exact comparison.
    """
    batch_hashes = batch.select(F.xxhash64(*keys).alias("_key_hash")).distinct()
    hash_matches = F.xxhash64(*keys) == F.col("_key_hash")
    if fits_broadcast(batch_hashes):
        return _split_by_match(existing, F.broadcast(batch_hashes), hash_matches)
    candidates, non_candidates = split_by_bloom_filter(existing, batch, keys)
    matched, false_positives = _split_by_match(candidates, batch_hashes, hash_matches)
    return matched, non_candidates.union(false_positives)


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match a key in ``batch`` and rows that cannot.

    The Bloom filter's size is capped, so its false positive rate rises once a batch exceeds eight million keys.
    """
    num_words = min(batch.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {num_words:d})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = batch.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    return _split_by_match(
        df,
        F.broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (({bit_mask}) & ~_bits) = 0"),
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate by key so that the result can be joined back to skewed data.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a shuffle.
    Also grouping by the key hash forces an extra shuffle of the aggregates, which meets that condition.
    """
    return (
        df.groupBy(*keys, F.xxhash64(*keys).alias("_hash"))
        .agg(*aliased_columns(**aggregates))
        .drop("_hash")
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting each hot key of ``facts`` across several tasks.

    Unless ``hot_keys`` is given (see ``TableStatistics.hot_keys``), an initial scan of the key columns finds them.
    Their fact rows are salted by input partition id, which separates even identical rows and is stable across
    retries, and their dimension rows are replicated for each salt value. Fact rows with a null key match nothing
    and are always salted. All other keys are joined normally.
    """
    if hot_keys is None:
        hot_keys = TableStatistics(lambda: facts, rows_per_task).hot_keys(keys)
    hot_key_table = pa.table(
        [list(hot_keys), list(hot_keys.values())],
        pa.schema({"_hot_key": "int64", "_parts": "int32"}),
    )
    salt_counts = F.broadcast(facts.sparkSession.createDataFrame(hot_key_table))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            salt_counts, F.xxhash64(*keys) == F.col("_hot_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_parts")

    fact_salt = F.expr("spark_partition_id() % coalesce(_parts, 1)")
    salted_facts = add_salt(
        facts, F.when(all_not_null(*keys), fact_salt).otherwise(F.spark_partition_id())
    )
    salted_dimension = add_salt(
        dimension, F.expr("explode(sequence(0, coalesce(_parts, 1) - 1))")
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def _split_by_match(
    df: DataFrame, other: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    return df.join(other, condition, "left_semi"), df.join(
        other, condition, "left_anti"
    )
