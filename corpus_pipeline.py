"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last return input rows unmodified. Each result is written to Parquet and read back, so losing an
executor requires recomputing at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.llm.corpus import deduplicate_by_id, read_documents
from tillmark.llm.exact_dedup import drop_exact_duplicates
from tillmark.llm.jobs import PACKING_END_ID, build_standard_mix
from tillmark.llm.language import filter_by_language_score, train_language_model
from tillmark.llm.mixing import repeat_documents
from tillmark.llm.packing import pack_documents
from tillmark.llm.simhash import drop_near_duplicates
from tillmark.llm.tokens import Vocabulary
from tillmark.workspace import IntermediateTables, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    Texts without letters, including null and empty texts, are always dropped; all others are classified without
    truncation. A missing label does not cause a document to be dropped, but a corpus with no labels yields an empty
    result. Duplicate rows count once in training and are kept or dropped together. Extra columns are preserved.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace, keeping the smallest id.

    Null texts are treated as empty, and long texts are compared in full. Rows with a null id are dropped, and only
    one row is kept per id. Extra columns are preserved, and empty input yields empty output.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component of SimHash fingerprints.

    Fingerprints use every word of a text; null texts and texts without words form one group. Rows with a null id are
    dropped, and only one row is kept per id. Extra columns are preserved, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source meets its target share. Copies keep their ``doc_id``.

    Null is treated as a regular source. Documents are never split, and those without words are included once. Rows
    with a null id are dropped and the rest are deduplicated by id. Extra columns are preserved, and empty input
    yields empty output.
    """
    docs = deduplicate_by_id(docs)
    return repeat_documents(docs, build_standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each piece's token ids, checksum and position in a training sequence.

    A null or empty text yields only the end-of-text token, and long texts are split into pieces. Duplicate rows and
    rows with a null id are all packed. Other columns are ignored, and empty input yields empty output.
    """
    return pack_documents(docs, Vocabulary.load(PACKING_END_ID)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with IntermediateTables() as intermediate_tables:
        for _, stage in filter_stages:
            docs = intermediate_tables.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))
