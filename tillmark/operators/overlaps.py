"""Count the members shared by each pair of items, without generating item pairs per member."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.operators.kernels import compute_cooccurrence_counts


def count_shared_members(
    df: DataFrame, group_cols: list[str], member: str, item: str
) -> DataFrame:
    """Count the distinct ``members`` that have both items, per group and pair ``item_a`` <= ``item_b``.

    An item paired with itself gives its own member count. Members may have any cardinality, but items
    should have low cardinality, such as banners or sites.

    The counts are the product of the member-by-item matrix's transpose with that matrix. Each task processes
    one Arrow batch at a time and returns only partial sums, so a member that has every item, such as a
    cashier's card, is still a single matrix row.
    """
    item_sets = (
        df.where(all_not_null(*group_cols, member, item))
        .groupBy(*group_cols, member)
        .agg(F.collect_set(item).alias("item_set"))
        .drop(member)
    )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, members in batch.groupby(group_cols):
                for pair_counts in compute_cooccurrence_counts(members["item_set"]):
                    yield pair_counts.assign(**dict(zip(group_cols, key, strict=True)))

    schema = df.select(
        *aliased_columns(item_a=item, item_b=item, members="0L"), *group_cols
    ).schema
    partial_sums = item_sets.mapInPandas(compute_partial_sums, schema)
    return partial_sums.groupBy(*group_cols, "item_a", "item_b").agg(
        *aliased_columns(members="sum(members)")
    )
