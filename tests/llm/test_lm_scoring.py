"""Test the suffix tree language model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, read_texts_by_id, words_of
from tests.support import assert_rows_equal
from tillmark.llm.jobs import document_likelihoods
from tillmark.llm.key_sets import sort_hashes
from tillmark.llm.lm_scoring import score_documents, train_suffix_model
from tillmark.llm.word_keys import word_keys


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3):
        self.depth = depth
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][word] += 1
        self.tokens = self.after[()].total()
        self.listed, self.escape = cache(self._listed), cache(self._escape)
        significant_contexts = filter(
            self.differs,
            [
                context
                for context, counts in self.after.items()
                if context and counts.total() > 2
            ],
        )
        self.states = {
            context[start:]
            for context in significant_contexts
            for start in range(len(context) + 1)
        } | {()}

    def steps(self, text):
        words = ["", *words_of(text), ""]
        return [
            (tuple(words[max(0, i - self.depth) : i]), words[i])
            for i in range(1, len(words))
        ]

    def _listed(self, context):
        total = self.after[context].total()
        return {
            word: (count - 0.75) / total
            for word, count in self.after[context].items()
            if count >= 3
        }

    def _escape(self, context):
        discounted_probs = self.listed(context)
        return (1 - sum(discounted_probs.values())) / (
            1 - sum(self.chance(context[1:], word) for word in discounted_probs)
        )

    def chance(self, context, word):
        if not context:
            return (self.after[()][word] + 1) / (self.tokens + len(self.after[()]) + 1)
        return self.listed(context).get(word) or self.escape(context) * self.chance(
            context[1:], word
        )

    def differs(self, context):
        discounted_probs = self.listed(context)
        divergence = sum(
            prob * math.log(prob / self.chance(context[1:], word))
            for word, prob in discounted_probs.items()
        )
        divergence += (1 - sum(discounted_probs.values())) * math.log(
            self.escape(context)
        )
        return (
            self.after[context].total() * divergence
            > len(discounted_probs) * math.log(self.tokens) / 2
        )

    def figures(self, text):
        ngrams = self.steps(text)
        states = [
            next(
                history[start:]
                for start in range(len(history) + 1)
                if history[start:] in self.states
            )
            for history, _ in ngrams
        ]
        return (
            len(ngrams),
            sum(self.after[()][word] > 0 for _, word in ngrams),
            self.tokens,
            sum(math.log10(self.chance((), word)) for _, word in ngrams),
            sum(
                math.log10(self.chance(state, word))
                for state, (_, word) in zip(states, ngrams, strict=True)
            ),
        )


def test_scores_match_reference_tree_and_probabilities_sum_to_one(spark, corpus_dir):
    texts = read_texts_by_id(corpus_dir)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    tree = ReferenceSuffixTree(
        [text for doc_id, text in texts.items() if not held_out[doc_id]]
    )
    result_df = document_likelihoods(spark, corpus_dir)

    assert_rows_equal(
        result_df,
        [
            (doc_id, held_out[doc_id], *tree.figures(text))
            for doc_id, text in texts.items()
        ],
    )
    deepest_state = max(tree.states, key=lambda state: (len(state), state))
    assert sum(
        tree.chance(deepest_state, word) for word in [*tree.after[()], "never seen"]
    ) == pytest.approx(1)
    assert (
        result_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_context_length_matches_markov_order(spark):
    rng = random.Random(0)

    def generate_words():
        """Sample a second-order Markov chain in which each word usually repeats the word two positions earlier."""
        words = rng.choices("abcd", k=2)
        for _ in range(200):
            words.append(words[-2] if rng.random() < 0.7 else rng.choice("abcd"))
        return words

    model = train_suffix_model(
        create_documents_df(spark, [" ".join(generate_words()) for _ in range(60)])
    )
    assert model.states == [4, 16, 0]
    words = generate_words()
    unseen_df = create_documents_df(
        spark, [" ".join(words), " ".join(rng.sample(words, len(words)))]
    )
    original, shuffled = score_documents(unseen_df, model).sort("doc_id").collect()
    assert shuffled.score < shuffled.base_score == pytest.approx(original.base_score)
    assert original.base_score < original.score


def test_rare_ngrams_are_scored_correctly_across_blocks_and_passes(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=100)) for _ in range(20)]
    texts += [
        f"{rng.choice('abcd')} p{n} q{n} r{n} a"
        for n in range(30)
        for _ in range(2 + n % 8)
    ] + [""] * 4
    docs = create_documents_df(spark, texts)
    tree = ReferenceSuffixTree(texts)
    model = train_suffix_model(docs)
    scores_df = score_documents(docs, model, block_bytes=300, waves=2)

    metrics_df = scores_df.selectExpr(
        "doc_id", "n_tokens", "n_known", f"{model.tokens}", "base_score", "score"
    )
    assert_rows_equal(
        metrics_df, [(doc_id, *tree.figures(text)) for doc_id, text in enumerate(texts)]
    )
    long_text = " ".join(texts) * 500
    assert_rows_equal(
        score_documents(create_documents_df(spark, [long_text]), model).selectExpr(
            *metrics_df.columns[1:]
        ),
        [tree.figures(long_text)],
    )


def test_word_keys_are_consistent_and_collision_free():
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "É",
        "\0",
        "\x08",
        "\x0e",
        "abcdefg",
        "x" * 15,
        *" \t\n\x0b\x0c\r",
    ]
    texts = [
        "".join(rng.choices(fragments, [3] * 8 + [1] * 6, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    keys, word_counts = word_keys(pa.array(["skipped", *texts]).slice(1))
    words = [word for text in texts for word in words_of(text)]
    assert word_counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(words, keys, strict=True))) == len(set(words)) == len(set(keys))


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([5, -(2**63), 3, 2**63 - 1, 4, -1, 3, -2])
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert hashes[sort_indices].tolist() == sorted_hashes.tolist() == sorted(hashes)
