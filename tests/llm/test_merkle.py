"""Test manifests against an in-memory reference Merkle tree."""

import hashlib
from collections import defaultdict
from dataclasses import replace
from itertools import batched

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.support import read_document_records
from tests.support import assert_rows_equal, shuffles_at_most
from tillmark.llm.corpus import read_documents
from tillmark.llm.merkle import LEAF_FIELDS, Manifest, TreeShape, write_manifest
from tillmark.workspace import materialize


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(record):
    values = [record.get(name) for name in LEAF_FIELDS]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def reference_merkle_tree(nodes, arity):
    """Return the root hash and the inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, position in zip(proofs, positions, strict=True):
            group, offset = groups[position // arity], position % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(records, arity=16):
    """Return the root hash and a (record, leaf hash, subtree root, proof) tuple for each record."""
    by_source = defaultdict(list)
    for record in sorted(
        records,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            plain_leaf(row),
        ),
    ):
        by_source[record["source"]].append(record)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree(list(map(plain_leaf, by_source[source])), arity)
        for source in sources
    ]
    root, source_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return root, [
        (record, plain_leaf(record), subroot, proof + source_proof)
        for source, (subroot, proofs), source_proof in zip(
            sources, trees, source_proofs, strict=True
        )
        for record, proof in zip(by_source[source], proofs, strict=True)
    ]


def assert_matches_reference_manifest(manifest, records):
    root, leaves = reference_manifest(records, manifest.shape.arity)
    assert manifest.root == root
    proof_expr = "transform(proof, step -> array(step.before, step.after))"
    assert_rows_equal(
        manifest.proofs().selectExpr("doc_id", "leaf", "subroot", proof_expr),
        [
            (record["doc_id"], leaf, subroot, list(map(list, proof)))
            for record, leaf, subroot, proof in leaves
        ],
    )


def test_proofs_match_reference_tree(spark, corpus_dir, tmp_path):
    manifest = write_manifest(read_documents(spark, corpus_dir), str(tmp_path))
    assert_matches_reference_manifest(manifest, read_document_records(corpus_dir))


@pytest.mark.parametrize(
    ("shape", "sizes", "stored"),
    [
        (TreeShape(), [1, 2, 16, 17, 255, 256, 257, 273], [0, 2, 4]),
        (TreeShape(2, 3), [*range(1, 19), 64, 65], [0, 3, 6, 9]),
        (TreeShape(3, 1), [1, 3, 4, 9, 10], [0, 1, 2, 3]),
    ],
)
def test_rebuilds_proofs_from_stored_levels_at_boundary_sizes(
    spark, corpus_of, tmp_path, many_tasks, shape, sizes, stored
):
    sources = [f"s{size}" for size in sizes for _ in range(size)]
    records = [
        {"doc_id": -i, "source": source, "text": "same"}
        for i, source in enumerate(sources)
    ]
    write_manifest(read_documents(spark, corpus_of(records)), str(tmp_path), shape)
    assert (
        sorted(int(path.name[-2:]) for path in (tmp_path / "documents").iterdir())
        == stored
    )
    assert_matches_reference_manifest(Manifest.open(spark, str(tmp_path)), records)


def test_handles_nulls_duplicates_non_ascii_sources_and_large_texts(
    spark, corpus_of, tmp_path
):
    rows = [(None, None, None)] * 2 + [
        (1, "", ""),
        (1, "", None),
        (1, "", "-"),
        (2, "￿", "é" * 3_000_000),
    ]
    records = [
        dict(zip(("doc_id", "source", "text"), row, strict=True))
        for row in (*rows, (3, "🛒", "x"))
    ]
    docs = read_documents(spark, corpus_of(records)).withColumns(
        dict.fromkeys(["tree", "digest", "proof"], F.lit(1))
    )
    manifest = write_manifest(docs, str(tmp_path))
    assert_matches_reference_manifest(manifest, records)
    assert_rows_equal(
        manifest.verify(docs).select("verified"), [(True,)] * len(records)
    )


def test_distinguishes_changed_missing_and_added_documents(spark, corpus_of, tmp_path):
    def make_docs(*rows):
        return read_documents(
            spark,
            corpus_of([{"doc_id": doc_id, "text": text} for doc_id, text in rows]),
        )

    manifest = write_manifest(
        make_docs((1, "kept"), (2, "changed"), (3, "lost")), str(tmp_path)
    )
    updated_docs = make_docs((1, "kept"), (2, "Changed"), (4, "added"))
    verification_df = manifest.verify(updated_docs).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    assert_rows_equal(
        verification_df, [(1, True, False), (2, False, False), (3, False, True)]
    )
    assert_rows_equal(manifest.unlisted(updated_docs).select("doc_id"), [(2,), (4,)])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_manifest(updated_docs, str(tmp_path))


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(
    spark, corpus_of, tmp_path
):
    for name, records in (("one", [{"doc_id": 7}]), ("none", [])):
        docs = read_documents(spark, corpus_of(records))
        manifest = write_manifest(docs, str(tmp_path / name))
        assert manifest.root == (plain_leaf(records[0]) if records else None)
        assert_rows_equal(
            manifest.verify(docs).selectExpr("size(proof)", "verified"),
            [(0, True)] * len(records),
        )
        assert (
            manifest.damage().isEmpty() and manifest.changes_since(manifest).isEmpty()
        )


def test_proof_lookup_shuffles_only_subtrees_on_requested_paths(
    spark, corpus_of, tmp_path
):
    records = [
        {"doc_id": doc_id, "source": "ab"[doc_id < 40]} for doc_id in range(5000)
    ]
    manifest = write_manifest(
        read_documents(spark, corpus_of(records)), str(tmp_path), TreeShape(3, 2)
    )
    requested_df = spark.createDataFrame(
        [(0,), (2500,), (2500,), (4999,), (-1,), (None,)], "doc_id long"
    )
    with shuffles_at_most(spark, 100):
        actual = {
            row.doc_id: list(map(tuple, row.proof))
            for row in manifest.proofs(materialize(requested_df)).collect()
        }
    reference_proofs = {
        record["doc_id"]: proof
        for record, *_, proof in reference_manifest(records, 3)[1]
    }
    assert actual == {doc_id: reference_proofs[doc_id] for doc_id in (0, 2500, 4999)}


def test_manifest_diff_reports_changes_and_skips_identical_subtrees(
    spark, corpus_of, tmp_path
):
    def make_manifest(name, records):
        return write_manifest(
            read_documents(spark, corpus_of(records)),
            str(tmp_path / name),
            TreeShape(8, 2),
        )

    old_records = [{"doc_id": doc_id, "source": "web"} for doc_id in range(4000)]
    edits = [
        old_records[7] | {"text": ""},
        old_records[3998] | {"source": None},
        old_records[3999],
        {"doc_id": None, "source": None},
    ]
    old_manifest = make_manifest("old", old_records)
    new_manifest = make_manifest(
        "new",
        [record for record in old_records if record["doc_id"] not in (7, 3990, 3998)]
        + edits,
    )
    with shuffles_at_most(spark, 300):
        expected = [
            (7, "changed"),
            (3990, "removed"),
            (3998, "changed"),
            (3999, "added"),
            (None, "added"),
        ]
        assert_rows_equal(new_manifest.changes_since(old_manifest), expected)
    assert new_manifest.changes_since(new_manifest).isEmpty()
    with pytest.raises(ValueError, match="same shape and fields"):
        new_manifest.changes_since(replace(old_manifest, fields=["doc_id"]))


def test_locates_corruption_in_stored_manifest(spark, corpus_of, tmp_path):
    records = [{"doc_id": doc_id, "source": "ab"[doc_id < 1]} for doc_id in range(10)]
    manifest = write_manifest(
        read_documents(spark, corpus_of(records)), str(tmp_path), TreeShape(2, 2)
    )
    assert manifest.damage().isEmpty()
    leaf_df, middle_df, top_df = manifest.document_tiers
    corrupted = replace(
        manifest,
        root="0" * 64,
        document_tiers=[leaf_df.filter("doc_id NOT IN (6, 9)"), middle_df, top_df],
    )
    assert_rows_equal(
        corrupted.damage(),
        [
            ("documents/level-02", "+a", 1),
            ("documents/level-02", "+a", 2),
            ("summary", "", 0),
        ],
    )
