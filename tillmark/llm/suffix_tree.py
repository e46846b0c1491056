"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), fitted and stored as DataFrames.

Depth ``k`` holds n-grams of ``k + 1`` symbols. An n-gram's key is a 64-bit hash of two n-grams from the previous
depth: its context, which drops the last symbol, and its suffix, which drops the first. A single boundary symbol
marks both the start and the end of each text.

The fitted tree is a set of gains, which sum to log10 of the ratio between a symbol's probability in the longest
preceding state and its probability at the root. Each state has a backoff gain, stored under the bitwise complement
of its key, that applies to any next symbol. Each n-gram listed for a state has an additional gain under its own key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillmark.functions.columns import aliased_columns
from tillmark.workspace import IntermediateTables

_DISCOUNT = 0.75
_ANCESTORS = ("parent", "grandparent")


def fit_gains(
    unigrams: DataFrame,
    ngram_tables: Sequence[DataFrame],
    num_tokens: int,
    scratch: IntermediateTables,
) -> DataFrame:
    """Smooth each context's next-symbol distribution and keep the contexts that differ enough from their parents.

    Listed symbols get their discounted probability, and the remaining mass backs off to the parent's distribution
    over all other symbols. A context becomes a state if its count times its Kullback-Leibler divergence from the parent
    exceeds the Bayesian information criterion penalty for its listed symbols. All suffixes of a state are also states.

    ``unigrams`` has each word's ``key``, ``count`` and probability (``chance``), and ``ngram_tables`` has the listed
    n-grams of each depth. Keys are distinct across depths, so all depths are fitted with the same few joins.
    ``ngram_tables`` are released. The result has the columns ``depth``, ``key``, ``gain`` and ``is_state``.
    """
    ngrams = _with_probabilities(unigrams, ngram_tables, scratch)
    log_backoff = "ln((1 - sum(chance)) / (1 - sum(inherited)))"
    kl_divergence = (
        f"sum(chance * ln(chance / inherited)) + (1 - sum(chance)) * {log_backoff}"
    )
    passes_bic = (
        f"total * ({kl_divergence}) > count(*) * {math.log(max(num_tokens, 1)) / 2!r}D"
    )
    contexts = ngrams.groupBy("depth", "context", "total", *_ANCESTORS).agg(
        *aliased_columns(escape=log_backoff, is_state=passes_bic)
    )
    for _ in range(1, len(ngram_tables), len(_ANCESTORS)):
        contexts = _mark_ancestors_as_states(contexts)
    states = scratch.store(
        contexts.filter("is_state").select("depth", "context", "escape")
    )
    ngram_gains = ngrams.join(states.drop("depth"), "context").selectExpr(
        "depth",
        "key",
        "(ln(chance / inherited) - escape) / ln(10) AS gain",
        "false AS is_state",
    )
    gains = scratch.store(
        ngram_gains.union(
            states.selectExpr("depth", "~context", "escape / ln(10)", "true")
        )
    )
    scratch.release(ngrams, states)
    return gains


def _with_probabilities(
    unigrams: DataFrame, ngram_tables: Sequence[DataFrame], scratch: IntermediateTables
) -> DataFrame:
    """Add each n-gram's probability (``chance``), its suffix's (``inherited``), and its context's ``total`` and ancestors."""
    words = unigrams.selectExpr(
        "*", "bigint(NULL) AS context", "bigint(NULL) AS suffix"
    )
    tables_by_depth = enumerate([words.drop("chance"), *ngram_tables])
    is_inner = f"depth < {len(ngram_tables)}"
    ngrams = reduce(
        DataFrame.unionByName,
        (
            table.selectExpr("*", f"{depth} AS depth")
            for depth, table in tables_by_depth
        ),
    )
    contexts = ngrams.filter(is_inner).selectExpr(
        "key AS context", "count AS total", "suffix AS parent"
    )
    probability_expr = f"(count - {_DISCOUNT}D) / total AS chance"
    estimates = scratch.store(
        ngrams.filter("depth > 0")
        .join(contexts, "context")
        .selectExpr("* EXCEPT (count)", probability_expr)
    )
    scratch.release(*ngram_tables)
    lower_order = estimates.filter(is_inner).selectExpr(
        "key AS suffix", "chance AS inherited", "parent AS grandparent"
    )
    suffixes = lower_order.union(words.select("key", "chance", "suffix"))
    return scratch.store(
        estimates.join(suffixes, "suffix").drop("suffix"), replacing=estimates
    )


def _mark_ancestors_as_states(contexts: DataFrame) -> DataFrame:
    """Mark the parent and grandparent of every state as states. Marks for a shared ancestor are combined map-side."""
    explode_expr = f"explode(IF(is_state, array(context, {', '.join(_ANCESTORS)}), array(context))) AS marked"
    passthrough_aggs = {
        name: f"max(IF(marked = context, {name}, NULL))"
        for name in ("depth", *_ANCESTORS, "escape")
    }
    grouped_marks = (
        contexts.selectExpr("*", explode_expr)
        .filter("marked IS NOT NULL")
        .groupBy("marked")
    )
    return grouped_marks.agg(
        *aliased_columns(**passthrough_aggs, is_state="bool_or(is_state)")
    ).withColumnRenamed("marked", "context")
