"""Detect PII with weak supervision, using only DataFrame operations.

Regex patterns generate candidate spans, and labeling functions vote on each one. Spark counts each
combination of votes and shape features across the corpus. From these counts, expectation-maximisation
estimates each labeler's accuracy. The resulting soft labels train one span classifier per PII kind, which
is applied as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.corpus import get_document_texts
from tillmark.llm.pii_rules import PII_KINDS, LABELERS
from tillmark.llm.weak_supervision import (
    estimate_accuracies,
    fit_classifier,
    soft_labels,
)
from tillmark.workspace import materialize

_CONTEXT_CHARACTERS = 40
# Classifier features other than the votes. Each has low cardinality, which bounds the size of the count table.
_SHAPE_FEATURES = {
    "bias": "1D",
    "length_class": "least(floor(log2(length(value))), 8) / 8D",
    "digit_share": "floor(4 * length(digits) / length(value)) / 4D",
    "is_grouped": "double(value RLIKE '[ .:-]')",
    "is_assigned": """double(before RLIKE '[=:] ?"?$')""",
}
_FEATURES = [*(labeler.name for labeler in LABELERS), *_SHAPE_FEATURES]


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier weights, with one weight vector per entry in ``PII_KINDS``."""

    accuracies: dict[str, float]
    weights: list[list[float]]

    def score(self) -> Column:
        """Return the probability that a row from ``extract_candidate_spans`` is PII."""
        weights_by_feature = zip(
            _FEATURES, zip(*self.weights, strict=True), strict=True
        )
        log_odds = sum(
            F.col(name) * F.lit(list(weights))[F.col("kind_number")]
            for name, weights in weights_by_feature
        )
        return 1 / (1 + F.exp(-log_odds))


def detect_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``kind_number``, ``start``, ``end``, ``base`` and ``score``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Well-formed email addresses, IPv4
    addresses, card numbers and international phone numbers are ``base`` spans and are always reported. Other
    kinds are reported if they score at least ``min_score`` and are not contained in another span. Null and
    empty texts produce no spans.
    """
    candidates = materialize(extract_candidate_spans(docs))
    is_base = F.col("kind_number").isin(
        [kind_number for kind_number, kind in enumerate(PII_KINDS) if kind.base]
    )
    scored = candidates.withColumns(
        {"base": is_base, "score": fit_span_model(candidates).score()}
    )
    accepted = scored.filter(
        F.when(F.col("base"), F.col("format") > 0).otherwise(
            F.col("score") >= min_score
        )
    )
    preceding_window = """PARTITION BY doc_id ORDER BY start, end DESC, kind_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    kind_name = F.lit([kind.name for kind in PII_KINDS])[F.col("kind_number")]
    return (
        accepted.withColumn(
            "covered_to", F.expr(f"coalesce(max(end) OVER ({preceding_window}), 0)")
        )
        .filter("base OR end > covered_to")
        .select(
            "doc_id",
            kind_name.alias("kind"),
            "kind_number",
            "start",
            "end",
            "base",
            "score",
        )
    )


def redact(docs: DataFrame, spans: DataFrame, block_size: int = 256) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Spark locates a code point by scanning from the start of the string. To avoid rescanning, the text between
    spans is sliced from blocks of ``block_size`` code points and concatenated once, so the cost is linear in the
    text length plus the number of spans.
    """

    def build_substring_expr(start: str, end: str) -> str:
        overlapping_blocks_expr = f"transform(sequence({start} DIV {block_size:d}, {end} DIV {block_size:d}), n -> get(blocks, int(n)))"
        return f"substring(array_join({overlapping_blocks_expr}, ''), int({start} % {block_size:d} + 1), int({end} - {start}))"

    preceding_window = "PARTITION BY doc_id ORDER BY start, end, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans_by_doc = (
        spans.selectExpr(
            "doc_id",
            "start",
            "end",
            "kind",
            f"coalesce(max(end) OVER ({preceding_window}), 0) AS reached",
        )
        .filter("end > reached")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                spans="sort_array(collect_list(struct(end, start, reached, kind)))",
                tail="max(end)",
            )
        )
    )
    blocks_expr = f"IF(spans IS NULL, NULL, regexp_extract_all(text, '(?s).{{1,{block_size:d}}}', 0)) AS blocks"
    parts_expr = f"transform(spans, span -> {build_substring_expr('span.reached', 'span.start')} || '[' || upper(span.kind) || ']')"
    redacted_expr = f"array_join({parts_expr}, '') || substring(text, int(tail + 1))"
    with_spans = (
        get_document_texts(docs)
        .join(spans_by_doc, "doc_id", "left")
        .selectExpr("*", blocks_expr)
    )
    # Bind the blocks to a lambda argument so they are computed once per text, even if the optimiser inlines the expression.
    single_eval_expr = f"transform(array(blocks), blocks -> {redacted_expr})[0]"
    return with_spans.selectExpr(
        "doc_id", f"coalesce({single_eval_expr}, text) AS text"
    )


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return every match of each PII kind's pattern, with its offsets, labeler votes and shape features."""
    cumulative_window = (
        "PARTITION BY doc_id, kind_number ORDER BY ordinal ROWS UNBOUNDED PRECEDING"
    )
    matches = _extract_matches(get_document_texts(docs)).selectExpr(
        "*",
        f"sum(gap + length(value)) OVER ({cumulative_window}) AS end",
        "regexp_replace(value, '[^0-9]', '') AS digits",
    )
    votes = {
        labeler.name: F.coalesce(
            *(
                F.when(F.col("kind_number") == kind_number, labeler.vote(kind))
                for kind_number, kind in enumerate(PII_KINDS)
            ),
            F.lit(0),
        )
        for labeler in LABELERS
    }
    return matches.select(
        "doc_id",
        "kind_number",
        *aliased_columns(start="end - length(value)"),
        "end",
        *aliased_columns(**votes, **_SHAPE_FEATURES),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate labeler accuracies and train the classifiers on aggregated counts from ``extract_candidate_spans``."""
    count_rows = sorted(candidates.groupBy("kind_number", *_FEATURES).count().collect())
    count_table = np.array(count_rows, float).reshape(-1, len(_FEATURES) + 2)
    kind_numbers = count_table[:, 0]
    features = count_table[:, 1:-1]
    counts = count_table[:, -1]
    votes = features[:, : len(LABELERS)]
    accuracies = estimate_accuracies(
        votes, counts, np.array([labeler.accuracy for labeler in LABELERS])
    )
    labels = soft_labels(votes, accuracies)
    weights = [
        fit_classifier(
            features, labels, counts * (kind_numbers == kind_number)
        ).tolist()
        for kind_number in range(len(PII_KINDS))
    ]
    return SpanModel(dict(zip(_FEATURES, accuracies.tolist(), strict=False)), weights)


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return each match's ``value``, the length of the ``gap`` since the previous match, and the surrounding text.

    Splitting a text on a pattern yields the gaps between its matches, so offsets can be derived from a running
    sum of gap and match lengths.
    """
    matches_by_kind = {
        kind.name: F.when(
            F.expr(kind.hint), F.regexp_extract_all("text", F.lit(kind.pattern), 0)
        )
        for kind in PII_KINDS
    }
    kind_structs = [
        F.struct(
            F.lit(kind_number).alias("kind_number"),
            F.col(kind.name).alias("found"),
            F.when(F.size(kind.name) > 0, F.split("text", kind.pattern)).alias("gaps"),
        )
        for kind_number, kind in enumerate(PII_KINDS)
    ]
    explode_matches_expr = f"""inline(transform(found, (value, n) -> named_struct(
        'ordinal', n, 'value', value, 'gap', length(gaps[n]),
        'before', right(gaps[n], {_CONTEXT_CHARACTERS}), 'after', left(gaps[n + 1], 2))))"""
    return (
        texts.withColumn("has_digit", F.col("text").rlike("[0-9]"))
        .select("doc_id", "text", *aliased_columns(**matches_by_kind))
        .select("doc_id", F.inline(F.array(*kind_structs)))
        .selectExpr("doc_id", "kind_number", explode_matches_expr)
    )
