"""Jobs that run each operator with its production settings on a full table from a data directory.

Large outputs, such as token ids, are reported as checksums.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.corpus import (
    get_document_texts,
    in_fold,
    read_documents,
    read_embeddings,
    collapse_whitespace,
)
from tillmark.llm.embedding_dedup import find_embedding_duplicates
from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.language import identify_languages, train_language_model
from tillmark.llm.lm_scoring import score_documents, train_suffix_model
from tillmark.llm.mixing import assign_cyclic_weights, mix_sources
from tillmark.llm.packing import pack_documents
from tillmark.llm.pii import detect_pii
from tillmark.llm.pii_rules import PII_KINDS
from tillmark.llm.simhash import simhash_groups
from tillmark.llm.substring_dedup import remove_repeated_passages
from tillmark.llm.token_counts import WholeTokenVocabulary, count_tokens
from tillmark.llm.token_store import write_token_store
from tillmark.llm.tokens import Vocabulary
from tillmark.workspace import ScratchFolder

PACKING_END_ID = 0
STORE_END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
COUNTING_VOCABULARY = "word_bpe_49k.json"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the position of each document piece."""
    pieces = pack_documents(
        read_documents(spark, data_dir), Vocabulary.load(PACKING_END_ID, tokenizer_path)
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and a digest of each document's base PII spans, and all its spans as ``kind:start:end``."""
    docs = read_documents(spark, data_dir)
    counts = {
        f"n_{kind.name}": f"count_if(kind = '{kind.name}')"
        for kind in PII_KINDS
        if kind.base
    }

    def format_spans_sql(condition: str) -> str:
        sorted_spans = f"sort_array(collect_list(if({condition}, struct(kind_number, start, end, kind), NULL)))"
        return f"array_join(transform({sorted_spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans = (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(detect_pii(docs), "doc_id", "left")
    )
    span_exprs = {
        "base_sha256": f"sha2({format_spans_sql('base')}, 256)",
        "spans": format_spans_sql("kind IS NOT NULL"),
    }
    return spans.groupBy("doc_id").agg(*aliased_columns(**counts, **span_exprs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` fifth of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with source weights cycling 3, 1, 2 and at most two copies per document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mix = build_standard_mix(read_documents(spark, data_dir))
    return mix.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = read_documents(spark, data_dir)
    store = write_token_store(
        docs,
        Vocabulary.load(STORE_END_ID, tokenizer_path),
        output or ScratchFolder(spark).uri,
    )
    fetched = store.fetch(docs.select("doc_id").distinct())
    return fetched.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at a cosine similarity of at least 0.95, and its near-duplicate group."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and list the removed spans as ``start:end``."""
    spans = "array_join(transform(removed, span -> concat_ws(':', span.start, span.end)), ',') AS removed_spans"
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.selectExpr("doc_id", "text", "removed_words", spans)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a model trained on all but the ``held_out`` seventh of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_suffix_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = simhash_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a text digest for matching across corpora."""
    docs = read_documents(spark, data_dir)
    digests = get_document_texts(docs).select(
        "doc_id", F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    vocab_file = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], COUNTING_VOCABULARY)
    )
    return count_tokens(
        read_documents(spark, data_dir),
        WholeTokenVocabulary.prove(vocab_file.read_text(encoding="utf-8")),
    )
