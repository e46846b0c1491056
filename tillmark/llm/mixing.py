"""Source mixing to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Of all sampling rates that give each source its target word count, those closest in relative entropy to sampling
every document once are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source.
The tilts minimize a convex dual whose gradient is the sampled word count minus the target. Newton's method finds
them, with one distributed aggregation per step, and the rates are then rounded to integer copy counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.corpus import deduplicate_by_id, word_count
from tillmark.operators.ranking import with_running_total
from tillmark.workspace import IntermediateTables, materialize

# Null-safe join key for a source.
_STRATUM = "coalesce(concat('=', source), '') AS stratum"
# Rounding compensates for any residual error in the rates, so a tighter tolerance is unnecessary.
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 200


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = docs.selectExpr("string(source) AS source").distinct()
    sortable_df = sources.selectExpr("source", "source IS NULL AS unnamed", "1L AS one")
    ranked_df = with_running_total(sortable_df, [], ["unnamed", "source"], "one")
    weight_array = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked_df.select(
        "source",
        weight_array[(F.col("before") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document needed for a mix of ``budget`` times the corpus word count.

    The budget is split across sources by ``weight``, which defaults to 0 for unlisted sources; null is treated as
    a regular source. Each ``target`` is capped at ``max_copies`` times the ``source_size``, and the excess is
    redistributed to the other sources. Each source's word count ends up within half a document of its target.
    Also returns each document's ``source``, ``size`` in words and sampling ``rate``. A document with no words is
    included once, and the result is deterministic for a given ``seed`` regardless of partitioning.
    """
    deduplicated_df = deduplicate_by_id(
        docs.selectExpr("doc_id", "string(source) AS source", "string(text) AS text")
    )
    with IntermediateTables() as intermediates:
        doc_sizes_df = intermediates.store(
            deduplicated_df.select(
                "doc_id", "source", F.expr(_STRATUM), word_count("text").alias("size")
            )
        )
        histogram_df = intermediates.store(
            doc_sizes_df.groupBy("stratum", "size").agg(
                *aliased_columns(documents="count(*)")
            )
        )
        sources = intermediates.store(
            histogram_df.groupBy("stratum")
            .agg(*aliased_columns(source_size="sum(size * documents)"))
            .join(
                weights.groupBy(F.expr(_STRATUM)).agg(
                    *aliased_columns(weight="double(sum(weight))")
                ),
                "stratum",
                "left",
            )
            .fillna(0, ["weight"])
        )
        tilts_df = _solve_dual(
            histogram_df,
            _allocate_word_targets(sources, budget, max_copies),
            max_copies,
            intermediates,
        )
        rates_df = intermediates.store(
            doc_sizes_df.join(
                tilts_df.drop("low", "high", "solved"), "stratum"
            ).withColumn("rate", _sampling_rate(max_copies))
        )
        mix_df = _round_to_copies(rates_df, seed)
        return materialize(
            mix_df.select(
                "doc_id", "source", "size", "source_size", "target", "rate", "copies"
            )
        )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and repeat each row, unchanged, according to its ``copies`` in ``mix``."""
    docs = deduplicate_by_id(docs)
    repeated_ids_df = mix.selectExpr(
        "doc_id", "explode(array_repeat(0, copies))"
    ).selectExpr("doc_id AS mixed_id")
    return docs.join(
        repeated_ids_df, docs["doc_id"] == repeated_ids_df["mixed_id"]
    ).select(docs["*"])


def _allocate_word_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    max_words = F.col("source_size") * max_copies
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        num_capped, remaining_budget, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, max_words.cast("double")),
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("tilt") * F.col("size") >= math.log(max_copies), float(max_copies))
        .otherwise(F.exp(F.col("tilt") * F.col("size")))
    )


def _solve_dual(
    histogram_df: DataFrame,
    sources: DataFrame,
    max_copies: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Solve for each source's ``tilt``, which is ``inf`` if its target is at the cap and ``-inf`` if it is zero.

    The dual is separable by source, so its Hessian is diagonal. Newton steps use the log of the word count, which
    is nearly linear in the tilt. A step that would leave the interval bracketing the root falls back to bisection.
    """
    log_max_copies = math.log(max_copies)
    is_capped = F.col("target") >= F.col("source_size") * max_copies
    is_unused = F.col("target") <= 0
    source_columns = ["stratum", "source_size", "target"]
    state_df = sources.select(
        *source_columns,
        *aliased_columns(
            tilt=F.when(is_capped, math.inf).when(is_unused, -math.inf).otherwise(0.0),
            low="least(0, ln(try_divide(target, source_size)))",
            high=F.lit(log_max_copies),
            solved=is_capped | is_unused,
        ),
    )
    expected_words = F.col("documents") * F.col("size") * _sampling_rate(max_copies)
    curvature = F.when(
        F.col("tilt") * F.col("size") <= log_max_copies, expected_words * F.col("size")
    )
    for _ in range(_MAX_NEWTON_STEPS):
        unsolved_df = state_df.filter("NOT solved")
        if unsolved_df.isEmpty():
            return state_df
        updated_df = (
            histogram_df.join(unsolved_df, "stratum")
            .groupBy(*source_columns, "tilt", "low", "high")
            .agg(
                F.sum(expected_words).alias("words"),
                F.sum(curvature).alias("curvature"),
            )
            .selectExpr(
                *source_columns,
                "tilt",
                "if(words < target, tilt, low) AS low",
                "if(words < target, high, tilt) AS high",
                f"abs(words - target) <= {_TOLERANCE} * target AS solved",
                "tilt - ln(words / target) * try_divide(words, curvature) AS newton",
            )
            .withColumn(
                "tilt",
                F.expr(
                    "if(solved, tilt, if(newton BETWEEN low AND high, newton, (low + high) / 2))"
                ),
            )
        )
        state_df = intermediates.store(
            updated_df.drop("newton").unionByName(state_df.filter("solved")),
            replacing=state_df,
        )
    raise ArithmeticError(
        f"The sampling rates did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def _round_to_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round all rates down, then round them up in random order until each source reaches its target word count.

    The order follows Pareto sampling (Rosén, 1997), so a document's probability of being rounded up is close to
    the fractional part of its rate.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    prioritized_df = rates_df.withColumns(
        {"fraction": F.col("rate") % 1, "uniform": uniform}
    ).selectExpr(
        "*",
        "try_divide(uniform * (1 - fraction), (1 - uniform) * fraction) AS priority",
        "if(fraction > 0, size, 0) AS offered",
    )
    shortfalls_df = rates_df.groupBy("stratum", "target").agg(
        *aliased_columns(shortfall="target - sum(floor(rate) * size)")
    )
    cumulative_df = with_running_total(
        prioritized_df, ["stratum"], ["priority", "doc_id"], "offered"
    )
    return cumulative_df.join(shortfalls_df.drop("target"), "stratum").withColumn(
        "copies",
        F.expr(
            "int(floor(rate)) + int(offered > 0 AND before + offered / 2 < shortfall)"
        ),
    )
