"""Test token counts against the tokenizer's encoding of each full text."""

import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import random_text, create_documents_df, read_texts_by_id
from tests.support import assert_rows_equal, get_query_plan
from tillmark.llm.jobs import COUNTING_VOCABULARY, document_token_counts
from tillmark.llm.token_counts import TokenCounter, WholeTokenVocabulary, count_tokens
from tillmark.llm.tokens import DEFAULT_VOCABULARY


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def reference_token_counts(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.fixture(scope="module")
def whole_tokens():
    return WholeTokenVocabulary.prove(read_tokenizer_definition(COUNTING_VOCABULARY))


def test_counts_match_tokenizer_without_shuffle(spark, corpus_dir, whole_tokens):
    texts = read_texts_by_id(corpus_dir)
    result = document_token_counts(spark, corpus_dir)
    counts = dict(
        zip(
            texts,
            reference_token_counts(whole_tokens.definition, texts.values()),
            strict=True,
        )
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_rows_equal(result.drop("n_whole"), expected)
    assert "Exchange" not in get_query_plan(result)


@pytest.mark.parametrize("vocabulary", [COUNTING_VOCABULARY, DEFAULT_VOCABULARY])
def test_counts_match_tokenizer_for_edge_case_characters_in_any_context(vocabulary):
    # Synthetic inputs that could break normalization, pre-tokenization or special-token matching at a boundary.
    fragments = [*" \t\n\x0b\x0c\r\x00\x1c\x85\xa0 　﻿̸́'.<>|1²İΣǅﬁ🛒", "  ", "ᄀ", "ᅡ"]
    fragments += [
        "e",
        "S",
        "ll",
        "'re",
        "Word",
        "12",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts += [
        f"a{character} {character}a"
        for character in characters[:0x3100] + rng.sample(characters, 3000)
    ]
    definition = read_tokenizer_definition(vocabulary)
    counts, _ = TokenCounter(WholeTokenVocabulary.prove(definition)).count(
        pa.array(texts)
    )
    assert counts.tolist() == reference_token_counts(definition, texts)


def test_excludes_vocabulary_entries_unreachable_by_bpe_merges(spark):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    verified_vocabulary = WholeTokenVocabulary.prove(tokenizer.to_str())
    assert verified_vocabulary.proven == set(vocabulary) - {"abc"}
    result = count_tokens(
        create_documents_df(spark, ["abc ab", "bc a"]), verified_vocabulary, limit=2
    )
    assert_rows_equal(result, [(0, 6, 3, True, 1), (1, 4, 2, False, 2)])


def test_rejects_tokenizer_with_bpe_dropout(whole_tokens):
    config = json.loads(whole_tokens.definition)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        WholeTokenVocabulary.prove(json.dumps(config))


def test_handles_nulls_duplicates_limit_boundary_and_large_text(
    spark, corpus_of, whole_tokens
):
    paragraph = random_text(random.Random(0), 1000) + "\n"
    (paragraph_tokens,) = reference_token_counts(whole_tokens.definition, [paragraph])
    texts = [
        (None, None),
        (1, "a " * 2048),
        (1, "a " * 2048),
        (2, "a " * 2049),
        (3, paragraph * 1000),
    ]
    result = document_token_counts(
        spark, corpus_of([{"doc_id": doc_id, "text": text} for doc_id, text in texts])
    )
    expected = [
        (None, 0, False),
        (1, 2048, False),
        (1, 2048, False),
        (2, 2049, True),
        (3, paragraph_tokens * 1000, True),
    ]
    assert_rows_equal(result.select("doc_id", "n_tokens", "over_limit"), expected)


def test_empty_input_returns_no_rows(spark, corpus_of):
    assert document_token_counts(spark, corpus_of([])).isEmpty()
