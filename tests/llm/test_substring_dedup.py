"""Test passage deduplication against a brute-force comparison of all paragraphs and sliding windows."""

import random
import re
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from tests.llm.support import (
    replace_random_words,
    random_text,
    reference_connected_components,
    create_documents_df,
    read_texts_by_id,
    words_of,
)
from tests.support import stages_run
from tillmark.llm.jobs import deduplicated_passages
from tillmark.llm.paragraphs import SimilarityConfig
from tillmark.llm.substring_dedup import remove_repeated_passages


def reference_remaining_words(texts, window_size):
    shingles = {}
    inverted_index = defaultdict(list)
    removed = defaultdict(set)
    for doc_id, text in texts.items():
        offset = 0
        for _, group in groupby(
            map(words_of, text.split("\n")), lambda words: len(words) >= window_size
        ):
            lines, paragraphs = list(filter(None, group)), []
            if sum(map(len, lines)) >= window_size > len(lines[0]):
                paragraphs.append((offset, sum(lines, [])))
            for words in lines:
                paragraphs.append((offset, words))
                offset += len(words)
            for start, words in paragraphs:
                shingles[doc_id, start, len(words)] = {
                    tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))
                }
    for paragraph, paragraph_shingles in shingles.items():
        for shingle in paragraph_shingles:
            inverted_index[shingle].append(paragraph)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    ]
    for (doc_id, offset, length), earliest in reference_connected_components(
        shingles, similar_pairs
    ).items():
        if earliest[0] < doc_id:
            removed[doc_id].update(range(offset, offset + length))
    for positions in removed.values():
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        ):
            if len(run := [position for _, position in group]) < window_size:
                positions.difference_update(run)

    first_seen, remaining = {}, {}
    for doc_id in sorted(texts):
        words, exact_matches = words_of(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            window = range(start, start + window_size)
            if not removed[doc_id].issuperset(window):
                if (
                    first_seen.setdefault(
                        hash(tuple(words[start : start + window_size])), doc_id
                    )
                    < doc_id
                ):
                    exact_matches.update(window)
        remaining[doc_id] = [
            word
            for n, word in enumerate(words)
            if n not in removed[doc_id] and n not in exact_matches
        ]
    return remaining


def test_removed_passages_match_brute_force(spark, corpus_dir):
    texts = read_texts_by_id(corpus_dir)
    rows = deduplicated_passages(spark, corpus_dir).collect()
    assert {
        row.doc_id: words_of(row.text) for row in rows
    } == reference_remaining_words(texts, 50)
    for row in rows:
        text = texts[row.doc_id]
        assert row.removed_words == len(words_of(text)) - len(words_of(row.text))
        for start, end in reversed(re.findall(r"(\d+):(\d+)", row.removed_spans)):
            text = text[: int(start)] + text[int(end) :]
        assert text == row.text


def test_deduplicates_large_near_duplicate_cluster_and_embedded_passages(
    spark, many_tasks
):
    rng = random.Random(0)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    variants = [random_text(rng, 90)]
    for _ in range(120):
        variants.append(
            replace_random_words(rng, rng.choice(variants), rng.choice([1, 1, 2, 6]))
        )
    paragraphs = [
        f"{random_text(rng, 80)} {n} {part} {n} {random_text(rng, 80)}"
        for n, part in enumerate([passage, short_passage] * 2)
    ]
    multiline_passage = passage.upper().replace(" ", "\n", 30)
    texts = [
        *paragraphs,
        multiline_passage,
        "\n".join([random_text(rng, 60)] * 2),
        *rng.sample(variants, len(variants)),
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, texts),
        50,
        SimilarityConfig(recall=0.99999, block_size=8),
    )

    deduped = dict(result.select("doc_id", "text").collect())
    assert {
        doc_id: words_of(text) for doc_id, text in deduped.items()
    } == reference_remaining_words(dict(enumerate(texts)), 50)
    assert [deduped[n] for n in range(6)] == [
        *texts[:2],
        texts[2].replace(passage, ""),
        texts[3],
        "",
        texts[5],
    ]


def test_removes_near_duplicate_multiline_passages_and_keeps_short_matches(spark):
    # The texts and their edits are synthetic.
    rng = random.Random(0)
    lines_a, lines_b = (
        [random_text(rng, n) for n in lengths]
        for lengths in [(30, 2, 30), (40, 8, 2, 40)]
    )
    near_duplicate = f"{lines_a[0]} x\n\n{lines_a[1]}\n{lines_a[2]} y"
    unique_text = random_text(rng, 45)
    one_line_edited = "\n".join(
        [lines_b[0], replace_random_words(rng, lines_b[1], 1), *lines_b[2:]]
    )
    short_matches = f"{lines_a[0]}\n{random_text(rng, 40)}\n{lines_a[2]}"
    texts = [
        "\n".join(lines_a),
        "\n".join(lines_b),
        short_matches,
        f"{unique_text}\n{near_duplicate}",
        one_line_edited,
        "",
        "a b",
    ]
    result = remove_repeated_passages(create_documents_df(spark, texts, partitions=7))
    assert [row.text for row in sorted(result.collect())] == [
        *texts[:3],
        f"{unique_text}\n",
        "",
        "",
        "a b",
    ]


def test_texts_without_duplicate_candidates_are_not_shuffled(spark, no_broadcasts):
    rng = random.Random(0)
    passage = random_text(rng, 60)
    large_texts = [rng.randbytes(10_000).hex() for _ in range(100)]
    docs = create_documents_df(spark, [passage, f"{passage} again", *large_texts])
    with stages_run(spark) as stages:
        rows = sorted(remove_repeated_passages(docs).collect())
    assert [row.text for row in rows] == [passage, "", *large_texts]
    assert all(row.removed_words == 0 and row.removed == [] for row in rows[2:])
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, large_texts)) / 4
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_recall_target_within_hash_budget(threshold):
    bands, rows = SimilarityConfig(threshold=threshold).banding()
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= 0.995
