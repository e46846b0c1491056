"""Corpus readers, and the id and word handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators.joins import split_by_bloom_filter

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

MAX_BLOOM_FILTER_WORDS = 1 << 21
_IDS_PER_BLOOM_WORD = 4
_SATURATION_IDS_PER_WORD = 32


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/conversations.parquet")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id: the greatest by ``text``, then by the row's JSON.

    Ordering by text first ensures that all operators keep the same text, whichever other columns they read.
    The id column is checked for duplicates first, so full rows are never shuffled if the ids are already unique.
    """
    non_null = df.filter(F.col(key).isNotNull())
    if non_null.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return non_null
    row_structs = non_null.select(key, F.struct("*").alias("row"))
    text = F.expr("coalesce(string(row.text), '')" if "text" in df.columns else "''")
    return (
        row_structs.groupBy(key)
        .agg(F.max_by("row", F.struct(text, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and a non-null ``text``."""
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def join_texts(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialised table by ``doc_id``. A Bloom filter avoids shuffling most unmatched texts."""
    return split_by_bloom_filter(texts, selected, ["doc_id"])[0].join(
        selected, "doc_id"
    )


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, max_filter_words: int = MAX_BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is null or not in ``excluded``.

    A Bloom filter of at most ``max_filter_words`` 64-bit words resolves most rows map-side, so only possible
    matches are shuffled for the exact anti join. Falls back to a plain anti join if the ids would saturate it.
    """
    ids = excluded.select(F.col("doc_id").alias("unwanted_id"))
    is_excluded = docs["doc_id"] == ids["unwanted_id"]
    num_ids = ids.count()
    if num_ids > max_filter_words * _SATURATION_IDS_PER_WORD:
        return docs.join(ids, is_excluded, "left_anti")
    num_words = min(num_ids // _IDS_PER_BLOOM_WORD + 1, max_filter_words)
    word, bits = _bloom_filter_bits(ids["unwanted_id"], num_words)
    bloom = F.broadcast(
        ids.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    )
    word, bits = _bloom_filter_bits(docs["doc_id"], num_words)
    might_match = (bloom["word"] == word) & (bloom["bits"].bitwiseAND(bits) == bits)
    unmatched, candidates = (
        docs.join(bloom, might_match, how) for how in ("left_anti", "left_semi")
    )
    return unmatched.union(candidates.join(ids, is_excluded, "left_anti"))


def collapse_whitespace(text: str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document hashes to ``fold`` out of ``num_folds`` deterministic folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _bloom_filter_bits(doc_id: Column, num_words: int) -> tuple[Column, Column]:
    """Return an id's Bloom filter word index and the mask of the three bits it sets in that word."""
    word_hash, *bit_hashes = (
        F.xxhash64(doc_id.cast("long"), F.lit(seed)) for seed in range(4)
    )
    first, second, third = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_hash.bitwiseAND(63).cast("int")
        )
        for bit_hash in bit_hashes
    )
    return F.pmod(word_hash, F.lit(num_words)), first.bitwiseOR(second).bitwiseOR(third)
