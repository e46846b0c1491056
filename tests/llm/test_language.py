"""Test the accuracy and calibration of language identification on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, read_document_records
from tests.support import assert_rows_equal
from tillmark.llm.corpus import read_documents
from tillmark.llm.jobs import document_languages
from tillmark.llm.language import (
    TrainingConfig,
    filter_by_language_score,
    train_language_model,
)


def is_held_out(record):
    return zlib.crc32(str(record["doc_id"]).encode()) % 5 == 0


def test_accuracy_on_held_out_documents(spark, sample_dir):
    records = {record["doc_id"]: record for record in read_document_records(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(record) for doc_id, record in records.items()
    }
    assert (
        np.mean(
            [
                row.lang_pred == records[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0.25 <= row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined_and_held_out_labels_do_not_leak(
    spark, odd_corpus, corpus_of
):
    records = read_document_records(odd_corpus)
    rows = document_languages(spark, odd_corpus).collect()
    ids_without_letters = {
        record["doc_id"]
        for record in records
        if not any(map(str.isalpha, record["text"] or ""))
    }
    assert {
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    } == ids_without_letters
    assert {row.lang_pred for row in rows} == {"en", "fr", "und"}
    relabelled = [
        record | {"lang": "xx"} if is_held_out(record) else record for record in records
    ]
    assert_rows_equal(document_languages(spark, corpus_of(relabelled)), rows)


def test_weights_are_sparse_and_scores_are_calibrated_under_label_noise(spark):
    rng = random.Random(0)

    def make_noisy_examples(count):
        """Generate synthetic texts with 20% label noise."""
        lang_pairs = [rng.sample(["en", "fr"], 2) for _ in range(count)]
        return [
            (random_text(rng, 25, lang), wrong_lang if rng.random() < 0.2 else lang)
            for lang, wrong_lang in lang_pairs
        ]

    docs = spark.createDataFrame(
        make_noisy_examples(4000), "text string, lang string"
    ).coalesce(2)
    model = train_language_model(
        docs, TrainingConfig(sample_per_language=1200, texts_per_shard=1000, l1=0.3)
    )

    predictions = [
        (*model.classify(text), label) for text, label in make_noisy_examples(1000)
    ]
    accuracy = np.mean([predicted == label for predicted, _, label in predictions])
    assert accuracy > 0.75 and np.mean(
        [score for _, score, _ in predictions]
    ) == pytest.approx(accuracy, abs=0.05)
    assert (
        0 < model.weights.any(axis=1).sum() < 0.9 * (model.idf < model.idf.max()).sum()
    )
    unseen_df = spark.createDataFrame(
        [(random_text(rng, 25),), ("Совсем другой язык",), ("42",), (None,)],
        "text string",
    )
    assert_rows_equal(
        filter_by_language_score(unseen_df, model, min_score=0.6), unseen_df.take(1)
    )


def test_duplicate_texts_do_not_affect_model(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus).select("text", "lang")
    baseline_model, duplicated_model = (
        train_language_model(
            docs.union(spark.range(num_copies).selectExpr("'eau que ment'", "'fr'"))
        )
        for num_copies in (1, 1_000_000)
    )
    assert np.array_equal(baseline_model.idf, duplicated_model.idf) and np.array_equal(
        baseline_model.weights, duplicated_model.weights
    )
    assert baseline_model.temperature == duplicated_model.temperature
    assert (
        duplicated_model.classify(random_text(random.Random(1), 1000, "fr") * 500)[0]
        == "fr"
    )


def test_logits_match_reference_tf_idf_and_ftrl(spark):
    examples = [
        ("the THE other", 0),
        ("thing", 0),
        ("eau que", 1),
        ("que ment the", 1),
        ("über", 2),
    ]
    df = spark.createDataFrame(examples, "text string, label int").coalesce(1)
    config = TrainingConfig(epochs=1, feature_bits=20)
    model = train_language_model(df.selectExpr("text", "string(label) AS lang"), config)

    def count_ngrams(text):
        padded = f" {text.lower()} "
        return Counter(
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        )

    doc_freqs = Counter(ngram for text, _ in examples for ngram in count_ngrams(text))
    z = Counter()
    squared_grads = Counter()

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(examples)) / (1 + doc_freqs[ngram]))
            for ngram in count_ngrams(text)
        }
        tf_idf = {
            ngram: (1 + math.log(count)) * idf[ngram]
            for ngram, count in count_ngrams(text).items()
        }
        return {
            ngram: value / math.hypot(*tf_idf.values())
            for ngram, value in tf_idf.items()
        }

    def compute_weight(key):
        soft_thresholded = math.copysign(max(abs(z[key]) - config.l1, 0), z[key])
        return -soft_thresholded / (
            (config.beta + math.sqrt(squared_grads[key])) / config.alpha + config.l2
        )

    def compute_logits(text):
        return [
            sum(
                value * compute_weight((ngram, label))
                for ngram, value in vectorize(text).items()
            )
            for label in range(3)
        ]

    for text, true_label in df.sort(F.xxhash64("text", "label", F.lit(0))).collect():
        exp_logits = list(map(math.exp, compute_logits(text)))
        for ngram, value in vectorize(text).items():
            for label in range(3):
                key, gradient = (ngram, label), value * (
                    exp_logits[label] / sum(exp_logits) - (label == true_label)
                )
                sigma = (
                    math.sqrt(squared_grads[key] + gradient**2)
                    - math.sqrt(squared_grads[key])
                ) / config.alpha
                z[key] += gradient - sigma * compute_weight(key)
                squared_grads[key] += gradient**2
    for text in ("other thing", "quel über"):
        assert model.logits(text) == pytest.approx(compute_logits(text), abs=1e-4)


def test_ties_resolve_to_first_language(spark):
    docs = spark.createDataFrame(
        [("eau", "fr"), ("the", "en")], "text string, lang string"
    ).coalesce(1)
    assert train_language_model(docs, TrainingConfig(epochs=0)).classify("eau") == (
        "en",
        0.5,
    )


def test_learns_100_languages_and_prunes_zero_weight_features(spark):
    rng = random.Random(0)

    def make_sentence(language):
        """Generate random words from a five-letter alphabet unique to the language."""
        letters = [chr(0x4E00 + 5 * language + offset) for offset in range(5)]
        return " ".join("".join(rng.choices(letters, k=2)) for _ in range(12))

    rows = [
        (make_sentence(language), f"l{language}")
        for language in range(100)
        for _ in range(8)
    ]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    model = train_language_model(docs, TrainingConfig(texts_per_shard=300))
    assert all(
        model.classify(make_sentence(language))[0] == f"l{language}"
        for language in range(100)
    )
    assert (
        model.weights[1:].any(axis=1).all() and len(model.weights) < len(model.idf) / 4
    )
