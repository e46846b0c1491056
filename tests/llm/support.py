"""Synthetic corpora and brute-force reference helpers shared across tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import Record, assert_rows_equal

_SYLLABLES = {
    "en": "th er ing an st wh ly ea".split(),
    "fr": "eau oi é que ment ai eux ç".split(),
}
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Record]:
    """Build a two-language corpus with nulls, blanks, special characters and very long texts.

    About a third of the documents are duplicates of a single text.
    """
    rng = random.Random(0)
    texts = [
        (random_text(rng, rng.randint(20, 400), lang), lang)
        for lang in ("en", "fr") * 25
    ]
    long_text = "\n".join(random_text(rng, 100) for _ in range(60))
    edge_cases = [
        None,
        None,
        "",
        " ",
        "\t\r\n\x0b\x0c",
        "12 + 34",
        "Th",
        "TH ER",
        "th  er",
    ]
    edge_cases += ["🛒\x00\x1c\xa0 É", "a<|endoftext|> b"]
    edge_cases += [
        long_text,
        long_text.replace("\n", " \t"),
        long_text + "x",
        f" {texts[0][0]}",
        texts[0][0].upper(),
    ]
    texts += [(text, rng.choice(["en", None])) for text in edge_cases] + [texts[1]] * 33
    ids = rng.sample([-(2**63), -7, 2**63 - 1, *range(len(texts) - 3)], len(texts))
    sources = ["web"] * 4 + ["Books", "", "é", None]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": rng.choice(sources),
            "n_chars": None,
        }
        for doc_id, (text, lang) in zip(ids, texts, strict=True)
    ]


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(partitions)


def read_document_records(folder: str) -> list[Record]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def read_texts_by_id(folder: str) -> dict[int, str]:
    return {
        record["doc_id"]: record["text"] or ""
        for record in read_document_records(folder)
    }


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER))


def reference_connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, T]:
    neighbours = defaultdict(list)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_by_node:
                component_by_node[node] = root
                frontier += neighbours[node]
    return component_by_node


def assert_matches_corpus_sql(
    result_df: DataFrame, folder: str, table: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
