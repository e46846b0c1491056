"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of
them at exactly zero. Tasks train on shards in parallel, and their states are averaged after each epoch.
The optimizer state is stored in a table of observed features, and the model keeps only those with nonzero weights.
Temperature scaling, fitted on held-out texts, then converts the logits into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import ColumnArrays, map_batches, slice_text_batches
from tillmark.operators.joins import split_by_bloom_filter
from tillmark.workspace import IntermediateTables

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.01, 10, 181)
# For each observed feature in a block, ``sums`` holds FTRL's ``z`` for every language, followed by its ``n``.
_STATE_SCHEMA = "block int, features binary, sums binary"
_FEATURES_PER_BLOCK = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a language identification model.

    N-grams of up to ``longest_gram`` characters are hashed to ``2 ** feature_bits`` features, which together with
    ``max_languages`` bounds the model size. Document frequencies cover all distinct texts. The classifier uses a
    sample of about ``sample_per_language`` texts per language, with one in ``calibration_share`` held out for
    calibration. ``alpha`` and ``beta`` set FTRL's learning rates, and ``l1`` and ``l2`` the regularization strengths.
    """

    longest_gram: int = 4
    feature_bits: int = 18
    max_languages: int = 256
    sample_per_language: int = 2_500
    calibration_share: int = 5
    texts_per_shard: int = 1_500
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with sparse weights.

    ``idf`` and ``rows`` have one value per feature. ``rows`` indexes into ``weights``, which has one column per
    language. All features without a nonzero weight share its first row, which is all zeros.
    """

    languages: list[str]
    longest_gram: int
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalized TF-IDF values."""
        features, counts = _count_ngrams(text, self.longest_gram, len(self.idf))
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, values / np.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        features, values = self.vector(text)
        return values @ self.weights.take(self.rows[features], axis=0)

    def classify(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties go to the first language.

        Returns ``und`` and 0 if the text has no letters or the model has no languages.
        """
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        probabilities = _softmax(
            self.logits(text).astype(np.float64) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def prediction(self, text: Column) -> Column:
        """Apply ``classify`` to a column, returning a struct of ``lang_pred`` and ``score``."""

        @F.pandas_udf("lang_pred string, score double")
        def classify_batch(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                map(self.classify, texts), columns=["lang_pred", "score"]
            )

        return classify_batch(text.cast("string"))


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and a ``text`` containing at least one letter.

    Texts are deduplicated per label, so duplicate rows do not affect the model.
    """
    labelled_df = docs.selectExpr("string(lang) AS lang", "string(text) AS text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with IntermediateTables() as intermediates:
        hashed_df = labelled_df.withColumn("text_hash", F.xxhash64("text"))
        dedup_keys = ["lang", "text_hash"]
        key_counts_df = intermediates.store(
            hashed_df.groupBy(*dedup_keys).agg(F.count("*").alias("copies"))
        )
        lang_counts = dict(
            sorted(
                key_counts_df.groupBy("lang").count().take(training.max_languages + 1)
            )
        )
        if len(lang_counts) > training.max_languages:
            raise ValueError(
                f"The labels name more than {training.max_languages} languages"
            )
        maybe_duplicate_df, unique_df = split_by_bloom_filter(
            hashed_df, key_counts_df.where("copies > 1"), dedup_keys
        )
        idf = _compute_idf(
            unique_df.union(maybe_duplicate_df.distinct()),
            sum(lang_counts.values()),
            training,
        )
    zero_weights = np.zeros(len(idf), np.int32), np.zeros(
        (1, len(lang_counts)), np.float32
    )
    model = LanguageModel(list(lang_counts), training.longest_gram, idf, *zero_weights)
    if len(lang_counts) < 2:
        return model
    with IntermediateTables() as intermediates:
        sample_df = intermediates.store(
            _sample_training_texts(labelled_df, lang_counts, training)
        )
        num_shards = (
            sum(
                min(count, training.sample_per_language)
                for count in lang_counts.values()
            )
            // training.texts_per_shard
            + 1
        )
        state_df = _fit_ftrl_state(
            sample_df.where("NOT calibrates"),
            num_shards,
            model,
            training,
            intermediates,
        )
        model = _with_weights(model, state_df, training)
        return replace(
            model, temperature=_fit_temperature(sample_df.where("calibrates"), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full text."""
    return docs.select("doc_id", model.prediction(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows classified as one of the model's languages with a probability of at least ``min_score``."""
    score = model.prediction(F.col("text"))["score"]
    return docs.where(score >= min_score if min_score > 0 else score > 0)


def _count_ngrams(
    text: str, max_n: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, max_n):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[offset:])
            * _HASH_MULTIPLIER
        )
    features = np.concatenate(ngram_hashes) >> (33 - num_features.bit_length())
    features.sort()
    bounds = np.concatenate(
        [[0], np.flatnonzero(features[1:] != features[:-1]) + 1, [len(features)]]
    )
    return features[bounds[:-1]].astype(np.intp), bounds[1:] - bounds[:-1]


def _compute_idf(
    labelled_df: DataFrame, num_docs: int, training: TrainingConfig
) -> np.ndarray:
    num_features = 1 << training.feature_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        doc_counts = np.zeros(num_features, np.int32)
        for batch in slice_text_batches(batches):
            for text in batch["text"].to_pylist():
                doc_counts[
                    _count_ngrams(text, training.longest_gram, num_features)[0]
                ] += 1
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    counts_df = map_batches(
        labelled_df.select("text"), count_partition, "feature long, texts long"
    )
    # Each task shuffles its own count vector. Materializing the totals frees those files before training writes more.
    with IntermediateTables() as intermediates:
        totals = intermediates.store(
            counts_df.groupBy("feature").agg(F.sum("texts").alias("texts"))
        ).toArrow()
    doc_frequencies = np.zeros(num_features)
    doc_frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_training_texts(
    labelled_df: DataFrame, lang_counts: dict[str, int], training: TrainingConfig
) -> DataFrame:
    """Sample texts by hash, so that duplicates never leak across the training/calibration split.

    A language with few texts needs them all for training and contributes none to calibration.
    """
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    lang_count = F.lit(list(lang_counts.values()))[label]
    is_sampled = F.pmod(F.xxhash64("text"), lang_count) < training.sample_per_language
    is_calibration = (
        F.pmod(F.hash("text"), F.lit(training.calibration_share)) == 0
    ) & (lang_count >= 2 * training.calibration_share)
    return (
        labelled_df.where(is_sampled)
        .select("text", label.alias("label"), is_calibration.alias("calibrates"))
        .distinct()
    )


def _fit_ftrl_state(
    train_df: DataFrame,
    num_shards: int,
    model: LanguageModel,
    training: TrainingConfig,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the FTRL state after the last epoch. Each shard receives the current state blocks before its texts."""
    state_df = train_df.sparkSession.createDataFrame([], _STATE_SCHEMA).limit(0)
    for epoch in range(training.epochs):
        sort_key = F.xxhash64("text", "label", F.lit(epoch))
        texts_df = train_df.withColumns(
            {"order": sort_key, "shard": F.pmod(F.hash(sort_key), F.lit(num_shards))}
        )
        replicated_state_df = state_df.selectExpr(
            "*", f"explode(sequence(0, {num_shards - 1:d})) AS shard"
        )
        sharded_df = texts_df.unionByName(
            replicated_state_df, allowMissingColumns=True
        ).repartitionById(num_shards, "shard")
        shard_states_df = map_batches(
            sharded_df.sortWithinPartitions("order"),
            partial(_train_shard, model, training),
            _STATE_SCHEMA,
        )
        combined_df = shard_states_df.withColumn("is_new", F.lit(True)).union(
            state_df.withColumn("is_new", F.lit(False))
        )
        state_df = intermediates.store(
            combined_df.groupBy("block").applyInArrow(
                _average_shard_states, _STATE_SCHEMA
            ),
            replacing=state_df,
        )
    return state_df


def _average_shard_states(block: pa.Table) -> pa.Table:
    """Average each feature's state over the shards that updated it, or keep its previous state if none did."""
    states = [
        (row["is_new"], *_deserialize_state_block(row)) for row in block.to_pylist()
    ]
    features = np.unique(
        np.concatenate([state_features for _, state_features, _ in states])
    )
    (old_sums, new_sums), shard_counts = np.zeros(
        (2, len(features), states[0][2].shape[1])
    ), np.zeros((len(features), 1))
    for is_new, state_features, sums in states:
        indices = np.searchsorted(features, state_features)
        (new_sums if is_new else old_sums)[indices] += sums
        shard_counts[indices] += is_new
    mean = np.where(
        shard_counts > 0, new_sums / np.maximum(shard_counts, 1), old_sums
    ).astype(np.float32)
    return pa.table(
        {
            "block": block["block"][:1],
            "features": [features.tobytes()],
            "sums": [mean.tobytes()],
        }
    )


def _deserialize_state_block(block: Mapping[str, Any]) -> tuple[np.ndarray, np.ndarray]:
    features = np.frombuffer(block["features"], np.int64)
    return features, np.frombuffer(block["sums"], np.float32).reshape(len(features), -1)


def _with_weights(
    model: LanguageModel, state_df: DataFrame, training: TrainingConfig
) -> LanguageModel:
    def compute_nonzero_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            features, sums = _deserialize_state_block(block)
            weights = _proximal_weights(*np.hsplit(sums, 2), training)
            is_nonzero = weights.any(axis=1)
            yield [block["block"]], [features[is_nonzero].tobytes()], [
                weights[is_nonzero].tobytes()
            ]

    blocks = sorted(
        map_batches(
            state_df,
            compute_nonzero_weights,
            "block int, features binary, weights binary",
        ).collect()
    )
    features = np.frombuffer(b"".join(block.features for block in blocks), np.int64)
    row_indices = model.rows.copy()
    row_indices[features] = np.arange(1, len(features) + 1)
    weights = np.frombuffer(
        b"".join([model.weights.tobytes(), *(block.weights for block in blocks)]),
        np.float32,
    )
    return replace(
        model, rows=row_indices, weights=weights.reshape(len(features) + 1, -1)
    )


def _proximal_weights(
    z: np.ndarray, n: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute weights from the FTRL state: ``z`` sums the adjusted gradients and ``n`` the squared gradients."""
    soft_thresholded = z - np.clip(z, -training.l1, training.l1)
    return -soft_thresholded / (
        (training.beta + np.sqrt(n)) / training.alpha + training.l2
    )


def _train_shard(
    model: LanguageModel, training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    z, n = np.zeros((2, len(model.idf), len(model.languages)), np.float32)
    is_updated = np.zeros(len(model.idf), bool)
    for row in (
        row for batch in slice_text_batches(batches) for row in batch.to_pylist()
    ):
        if row["text"] is None:
            features, sums = _deserialize_state_block(row)
            z[features], n[features] = np.hsplit(sums, 2)
            continue
        features, values = model.vector(row["text"])
        z_before = z.take(features, axis=0)
        n_before = n.take(features, axis=0)
        weights = _proximal_weights(z_before, n_before, training)
        errors = _softmax(values @ weights)
        errors[row["label"]] -= 1
        gradient = np.outer(values, errors)
        n[features] = n_after = n_before + gradient**2
        z[features] = (
            z_before
            + gradient
            - (np.sqrt(n_after) - np.sqrt(n_before)) / training.alpha * weights
        )
        is_updated[features] = True
    for block_start in range(0, len(is_updated), _FEATURES_PER_BLOCK):
        if len(
            features := block_start
            + np.flatnonzero(
                is_updated[block_start : block_start + _FEATURES_PER_BLOCK]
            )
        ):
            yield [block_start], [features.tobytes()], [
                np.hstack([z[features], n[features]]).tobytes()
            ]


def _fit_temperature(calibration_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes cross-entropy.

    Labels are smoothed because a perfectly classified sample would drive the temperature to zero.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slice_text_batches(batches):
            yield batch["label"], [
                model.logits(text) for text in batch["text"].to_pylist()
            ]

    scored_rows = map_batches(
        calibration_df, score_partition, "label int, logits array<float>"
    ).collect()
    if not scored_rows:
        return 1.0
    logits = np.array([row.logits for row in scored_rows])
    num_classes = len(model.languages)
    smoothing = 1 / (len(scored_rows) + 2)
    targets = (
        np.eye(num_classes)[[row.label for row in scored_rows]] * (1 - smoothing)
        + smoothing / num_classes
    )

    def cross_entropy(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            np.logaddexp.reduce(scaled_logits, axis=1)
            - (targets * scaled_logits).sum(axis=1)
        ).mean()

    return float(min(_TEMPERATURES, key=cross_entropy))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
