"""Test PII detection against reference regexes. All addresses, numbers, keys and names are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    make_edge_case_documents,
    create_documents_df,
    read_texts_by_id,
)
from tests.support import assert_rows_equal, get_query_plan
from tillmark.llm.corpus import read_documents
from tillmark.llm.jobs import personal_data_spans
from tillmark.llm.pii import extract_candidate_spans, detect_pii, redact
from tillmark.llm.weak_supervision import (
    estimate_accuracies,
    fit_classifier,
    soft_labels,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_base_spans(spark, folder):
    rows = {row.doc_id: row for row in personal_data_spans(spark, folder).collect()}
    texts = read_texts_by_id(folder)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        ]
        expected_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert rows[doc_id][1:6] == (
            *map(len, spans_by_kind),
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        ), repr(text)
        assert rows[doc_id].spans.startswith(expected_spans)
    return {doc_id: (texts[doc_id], row.spans) for doc_id, row in rows.items()}


def test_detects_base_spans_and_secrets_without_flagging_plain_text(spark, sample_dir):
    for text, spans in assert_base_spans(spark, sample_dir).values():
        assert spans.count("secret") == text.lower().count('token = "')
        assert re.search("[0-9@]", text) or not spans


def test_base_spans_match_reference_on_fuzzed_input(spark, corpus_of):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "-",
        " ",
        "\n",
        "+",
        "(",
        "🛒é",
        "x",
        "0",
        "7",
        "256",
        "0000000000255",
        "1.2.3.4",
    ]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010", "00000000"]
    fuzzed_docs = [
        {"doc_id": n, "text": "".join(rng.choices(fragments, k=14))}
        for n in range(1000, 2500)
    ]
    assert_base_spans(spark, corpus_of(make_edge_case_documents() + fuzzed_docs))


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + " @ 1", "Ab" * 100_000]
    texts += ["a@b" + ".c" * 100_000, "a@b.c " * 5000]
    spans = detect_pii(create_documents_df(spark, texts))
    assert_rows_equal(
        spans.groupBy("doc_id", "kind").count(), [(4, "email", 1), (5, "email", 5000)]
    )


def test_detects_additional_pii_kinds_from_context_and_gazetteers(spark):
    cases = {
        "Write to jane [at] example [dot] org today": "Write to [MAILBOX] today",
        "🛒 Call (555) 010-4477 or +1 (555) 010-4478.": "🛒 Call [TELEPHONE] or [PHONE].",
        "Your order 555-010-4477 has left": None,
        "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
        "Lot XX89 3704 0044 0532 0130 01 sold": None,
        "SSN: 078-05-1120, not 000-05-1120": "SSN: [SSN], not 000-05-1120",
        'password = "f00dfacef00dface12345678"': 'password = "[SECRET]"',
        "see commit f00dfacef00dface12345678": None,
        "Dear Zork Quibble, meet Maria Quibble at 12 Elm Street.": "Dear [NAME], meet [NAME] at [ADDRESS].",
        "the Green Valley lies near Paul Quibble University": None,
        "amex 3782 822463 10005 from 2001:db8::8a2e:7334": "amex [ACCOUNT] from [DEVICE]",
        "version 1.2.3.4": "version [IP]",
    }
    docs = create_documents_df(spark, list(cases))
    redacted = dict(redact(docs, detect_pii(docs)).collect())
    assert redacted == {
        n: expected or text for n, (text, expected) in enumerate(cases.items())
    }


def test_extracts_obfuscated_emails_as_candidates(spark):
    # The email addresses are synthetic.
    at_variants = [" at ", " [at] ", "(at)", " [at) ", "(at]"]
    dot_variants = [".", " dot ", " [dot] ", "(dot)"]
    texts = [f"jane{at}example{dot}com" for at in at_variants for dot in dot_variants]
    spans = extract_candidate_spans(create_documents_df(spark, texts)).select(
        "doc_id", "start", "end"
    )
    assert_rows_equal(
        spans, [(doc_id, 0, len(text)) for doc_id, text in enumerate(texts)]
    )


def test_candidate_extraction_uses_no_python_udfs(spark, odd_corpus):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_query_plan(extract_candidate_spans(read_documents(spark, odd_corpus))),
    )


def test_learns_accuracies_and_classifier_from_votes_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], 20_000)
    is_correct = rng.random((20_000, 4)) < true_accuracies
    abstains = rng.random((20_000, 4)) < 0.2
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * ~abstains
    ones = np.ones(20_000)

    accuracies = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), expected=np.full(4, 0.7)
    )
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)
    features = np.column_stack([ones, true_labels + rng.normal(scale=0.3, size=20_000)])
    assert (
        np.mean(
            np.sign(
                features
                @ fit_classifier(features, soft_labels(votes, accuracies), ones)
            )
            == true_labels
        )
        > 0.99
    )


def test_redact_handles_large_text_and_nested_or_overlapping_spans(spark):
    line = "é🛒 some words\n" * 5 + "SECRET"
    end_offsets = spark.range(len(line), 30_001 * len(line), len(line))
    disjoint_spans = end_offsets.selectExpr(
        "0L AS doc_id", "id - 6 AS start", "id AS end"
    )
    overlapping_spans = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 5), (1, 2, 3), (1, 4, 7)], disjoint_spans.schema
    )
    spans = disjoint_spans.union(overlapping_spans).selectExpr("*", "'key' AS kind")
    redacted = dict(
        redact(
            create_documents_df(spark, [line * 30_000 + ".", "0123456789", None]), spans
        ).collect()
    )
    assert redacted == {
        0: line.replace("SECRET", "[KEY]") * 30_000 + ".",
        1: "0[KEY][KEY]789",
        2: "",
    }
