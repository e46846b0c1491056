"""Test each pipeline stage, and how the jobs handle empty tables and duplicate rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import make_edge_case_documents, random_text, words_of
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_simhash import brute_force_components, reference_simhash
from tillmark.llm import jobs
from tillmark.llm.corpus import read_documents
from tillmark.workspace import materialize

EXPECTED_ROWS_FOR_DUPLICATE_INPUT = {
    jobs.packed_pieces: 4,
    jobs.document_languages: 4,
    jobs.personal_data_spans: 1,
    jobs.source_mix: 1,
    jobs.stored_token_ids: 1,
    jobs.deduplicated_passages: 1,
    jobs.document_likelihoods: 1,
    jobs.simhash_components: 1,
    jobs.exact_duplicate_groups: 1,
}


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_of, plain_ids
):
    records = make_edge_case_documents()
    folder = corpus_of([*records, *records[:3], records[4] | {"doc_id": None}])
    docs = read_documents(spark, folder)
    stage_outputs = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
    raw, lang_filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    assert (
        set(mixed)
        <= set(near_deduped)
        <= set(exact_deduped)
        <= set(lang_filtered)
        <= set(raw)
    )
    assert all(any(map(str.isalpha, row.text)) for row in lang_filtered)
    assert {row for row in raw if len(words_of(row.text or "")) >= 20} <= set(
        lang_filtered
    )
    min_id_by_text = {}
    for row in sorted(
        (row for row in lang_filtered if row.doc_id is not None),
        key=lambda row: row.doc_id,
    ):
        min_id_by_text.setdefault(
            re.sub(r"\s+", " ", row.text, flags=re.ASCII), row.doc_id
        )
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        min_id_by_text.values()
    )
    components = brute_force_components(
        {row.doc_id: reference_simhash(row.text) for row in exact_deduped}, 2
    )
    assert (
        sorted(row.doc_id for row in near_deduped)
        == sorted(set(components.values()))
        != sorted(components)
    )
    assert max(Counter(mixed).values()) == 2
    token_counts = Counter(
        token for piece in pieces for token in np.frombuffer(piece.ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        token for row in mixed for token in (*plain_ids(row.text), 0)
    )
    assert sum(get_sequence_lengths(pieces, 2048)) == token_counts.total()


def test_pipeline_handles_empty_corpus(spark, corpus_of):
    result = corpus_pipeline.run(spark, corpus_of([]))
    assert result.isEmpty() and "sequence_id" in result.columns


@pytest.mark.parametrize("job", EXPECTED_ROWS_FOR_DUPLICATE_INPUT)
def test_jobs_handle_empty_tables_duplicate_ids_and_null_rows(spark, corpus_of, job):
    assert job(spark, corpus_of([])).collect() == []
    duplicates = [
        {"doc_id": 3, "text": text, "lang": "en"}
        for text in ("same words", "same words", "other words")
    ]
    assert (
        len(job(spark, corpus_of([*duplicates, {}])).collect())
        == EXPECTED_ROWS_FOR_DUPLICATE_INPUT[job]
    )


def test_pipeline_and_standalone_jobs_do_not_truncate_large_text(
    spark, corpus_of, plain_ids
):
    rng = random.Random(0)
    lines = [random_text(rng, 100) for _ in range(4000)]
    text = "\n".join(lines)
    texts = [text, text.replace("\n", " \n"), f"{text} th", lines[-1]]
    folder = corpus_of(
        [
            {"doc_id": doc_id, "text": text, "lang": "en"}
            for doc_id, text in enumerate(texts)
        ]
    )
    token_ids = plain_ids(text)

    pieces = {row[:2]: row.ids for row in corpus_pipeline.run(spark, folder).collect()}
    assert len(text) > 2 << 20 and {doc_id for doc_id, _ in pieces} == {0, 3}
    assert (
        b"".join(pieces[key] for key in sorted(pieces) if key[0] == 0)
        == np.array([*token_ids, 0], "<u4").tobytes()
    )
    assert (
        min(jobs.stored_token_ids(spark, folder).collect()).n_tokens
        == len(token_ids) + 1
    )
    assert min(jobs.document_likelihoods(spark, folder).collect()).n_tokens == 400_001
    removed_words = dict(
        jobs.deduplicated_passages(spark, folder)
        .select("doc_id", "removed_words")
        .collect()
    )
    assert removed_words == {0: 0, 1: 400_000, 2: 400_001, 3: 100}
