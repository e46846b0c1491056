"""Skew-aware joins of receipts to headers, where a receipt key may be hot in both the lines and the headers.

Lines are aggregated to one row per receipt upstream, so only header skew remains: a till stuck on one ticket
number can emit any number of headers with the same key, all with different customers. These hot keys are read
from the source statistics. Their headers are never partitioned by receipt key. Instead, the matching receipt rows
(at most ``MAX_HOT_KEYS``) are broadcast. All other headers are shuffled once, by receipt key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY

_RECEIPT_KEY_SQL = ", ".join(RECEIPT_KEY)


def join_headers(
    receipts: DataFrame, headers: DataFrame, sources: Sources
) -> DataFrame:
    """Inner join ``receipts`` (one row per receipt) to rows derived from the headers of ``sources``."""
    if (is_hot := _is_hot_receipt(sources)) is None:
        return receipts.join(headers, RECEIPT_KEY)
    regular_joined = receipts.join(headers.filter(~is_hot), RECEIPT_KEY)
    hot_joined = F.broadcast(receipts.filter(is_hot)).join(
        headers.filter(is_hot), RECEIPT_KEY
    )
    return regular_joined.unionByName(hot_joined)


def join_header_versions(
    receipts: DataFrame,
    headers: DataFrame,
    sources: Sources,
    version_cols: Sequence[str],
    sum_exprs: Mapping[str, str],
    how: str = "inner",
    within: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join one row per receipt to its header versions, grouped by ``version_cols`` and ``within``.

    ``sum_exprs`` maps names to expressions to sum. Each yields two columns: ``<name>`` for the version total and
    ``all_<name>`` for the receipt total. ``is_first`` flags one version per receipt, so receipts can be counted
    without a distinct. The non-null ``within`` columns extend the receipt key for ``all_<name>`` and ``is_first``.
    """
    group_cols = [*RECEIPT_KEY, *within]

    def aggregate_versions(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, *version_cols).agg(
            *aliased_columns(**{name: f"sum({sum_exprs[name]})" for name in sum_exprs})
        )

    def aggregate_with_totals(df: DataFrame) -> DataFrame:
        receipt_window = (
            f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(version_cols)}"
        )
        full_window = (
            f"{receipt_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        totals = [
            f"sum({name}) OVER ({full_window}) AS all_{name}" for name in sum_exprs
        ]
        is_first = f"row_number() OVER ({receipt_window}) = 1 AS is_first"
        return aggregate_versions(df.repartition(*RECEIPT_KEY)).selectExpr(
            "*", *totals, is_first
        )

    if (is_hot := _is_hot_receipt(sources)) is None:
        return receipts.join(aggregate_with_totals(headers), RECEIPT_KEY, how)
    regular_joined = receipts.filter(~is_hot).join(
        aggregate_with_totals(headers.filter(~is_hot)), RECEIPT_KEY, how
    )
    hot_versions = aggregate_versions(headers.filter(is_hot)).withColumn(
        "_version", F.struct(*version_cols)
    )
    totals = aliased_columns(
        _first="min(_version)", **{f"all_{name}": f"sum({name})" for name in sum_exprs}
    )
    hot_summary = receipts.filter(is_hot).join(
        hot_versions.groupBy(*group_cols).agg(*totals), RECEIPT_KEY, how
    )
    hot_joined = (
        F.broadcast(hot_summary)
        .join(hot_versions, group_cols)
        .withColumn("is_first", F.expr("_version <=> _first"))
    )
    if how == "left":
        hot_joined = hot_joined.unionByName(
            hot_summary.filter("_first IS NULL"), allowMissingColumns=True
        )
    return regular_joined.unionByName(hot_joined.drop("_version", "_first"))


def _is_hot_receipt(sources: Sources) -> Column | None:
    hashes = sources.statistics("receipt_headers").hot_keys(RECEIPT_KEY)
    return (
        F.expr(
            f"xxhash64({_RECEIPT_KEY_SQL}) IN ({', '.join(f'{key}L' for key in hashes)})"
        )
        if hashes
        else None
    )
