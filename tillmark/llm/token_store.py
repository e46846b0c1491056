"""Storage for token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a directory with three kinds of files. All binary data is little-endian:

- ``shard-N.ids``: token ids only, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are
  sorted by ascending ``doc_id`` within and across shards.
- ``index-N.mph``: the index partition for keys whose fingerprint is N modulo the partition count. It holds
  a perfect hash function followed by one ``SLOT_DTYPE`` record per key.
- ``manifest.json``: the id dtype, the number of index partitions and the token count of each shard. It is
  written last, so its presence marks the store as complete.

Fingerprints are a bijective hash of the key, so lookups never return false positives.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import (
    ColumnArrays,
    to_bytes_and_offsets,
    map_batches,
    splitmix64,
    start_offsets,
    slice_text_batches,
)
from tillmark.llm.corpus import get_document_texts
from tillmark.llm.files import resolve_filesystem
from tillmark.llm.perfect_hash import PerfectHash
from tillmark.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary
from tillmark.workspace import IntermediateTables

SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("offset", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("copies", "<u8"),
    ]
)

_MANIFEST_FILE = "manifest.json"
_DOC_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_SLOT_SCHEMA = f"{_DOC_LOCATION_SCHEMA}, copies long"
_FETCHED_SCHEMA = "doc_id long, start long, n_tokens long, ids binary, copies long"
_TOKENS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class TokenStore:
    """A reader for an existing store. ``location`` is a path or URI that PyArrow can open on every executor."""

    location: str
    id_type: str
    index_parts: int
    shard_tokens: list[int]
    _open_parts: dict[int, tuple[PerfectHash, np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, location: str) -> TokenStore:
        with _open_input(location, _MANIFEST_FILE) as file:
            return cls(location, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None, without Spark: one probe of a cached index partition and one read."""
        fingerprint = splitmix64(np.array([doc_id], np.int64))
        part = int(fingerprint[0]) % self.index_parts
        if part not in self._open_parts:
            self._open_parts[part] = self._load_part(part)
        _, slots = _probe_index(*self._open_parts[part], fingerprint)
        for offset, shard, n_tokens in slots[["offset", "shard", "n_tokens"]].tolist():
            with _open_input(self.location, _shard_name(shard)) as file:
                return self._read_ids(file, offset, n_tokens)
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the global ``start`` offset, ``n_tokens`` and ``ids`` for each ``doc_id`` in ``keys`` that is stored.

        ``copies`` is the number of source rows with that id, i.e. how many times a training run should use the document.
        Keys are shuffled by index partition for the lookup, then by shard for the read.
        """
        keys_df = _with_index_part(
            keys.selectExpr("bigint(doc_id) AS doc_id").dropna(), self.index_parts
        )
        locations_df = map_batches(
            _partition_by_number(keys_df, self.index_parts, "part"),
            self._locate,
            _SLOT_SCHEMA,
        )
        sorted_df = _partition_by_number(
            locations_df, len(self.shard_tokens), "shard", "offset"
        )
        return map_batches(sorted_df, self._read, _FETCHED_SCHEMA)

    def _load_part(self, part: int) -> tuple[PerfectHash, np.ndarray]:
        with _open_input(self.location, _index_name(part)) as file:
            data = file.read()
        perfect_hash = PerfectHash.from_bytes(data)
        return perfect_hash, np.frombuffer(
            data, SLOT_DTYPE, offset=perfect_hash.byte_size
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        index = None
        for batch in batches:
            index = index or self._load_part(batch["part"][0].as_py())
            doc_ids = batch["doc_id"].to_numpy()
            match_indices, slots = _probe_index(*index, splitmix64(doc_ids))
            yield doc_ids[match_indices], *(
                slots[name].astype(np.int64)
                for name in ("shard", "offset", "n_tokens", "copies")
            )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            locations_pdf = batch.to_pandas()
            shard = int(locations_pdf["shard"][0])
            shard_start = sum(self.shard_tokens[:shard])
            with _open_input(self.location, _shard_name(shard)) as file:
                for _, chunk in locations_pdf.groupby(
                    locations_pdf["n_tokens"].cumsum() // _TOKENS_PER_BATCH
                ):
                    spans = zip(chunk["offset"], chunk["n_tokens"], strict=True)
                    ids = [self._read_ids(file, *span).tobytes() for span in spans]
                    yield chunk["doc_id"], shard_start + chunk["offset"], chunk[
                        "n_tokens"
                    ], ids, chunk["copies"]

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, n_tokens: int
    ) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard_file.read_at(n_tokens * itemsize, offset * itemsize),
            self.id_type,
            n_tokens,
        ).astype(TOKEN_ID_DTYPE)


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    location: str,
    shard_bytes: int = 48 << 20,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize every document, append the EOS id, and write a new store to ``location``, which must be empty.

    Each shard holds the token ids for about ``shard_bytes`` of text. A null or empty text is stored as just
    the EOS id, and empty input produces a store in which every lookup misses. Files are written atomically,
    so failed, retried or speculative tasks are safe.

    Rows with the same id, such as upsampled documents in a mix, are deduplicated and the index records their count.
    """
    file_system, folder = resolve_filesystem(location)
    if file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        raise FileExistsError(f"{location} is not empty")
    file_system.create_dir(folder)
    texts_df = get_document_texts(docs)
    n_docs, text_bytes = texts_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 1), 0)"
    ).first()
    n_shards = text_bytes // shard_bytes + 1
    n_parts = n_docs // keys_per_part + 1
    id_type = "<u2" if vocabulary.largest_id < 2**16 else "<u4"
    sorted_df = texts_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    with IntermediateTables() as scratch:
        write_shard = partial(_write_shard, vocabulary, location, id_type)
        locations_df = scratch.store(
            map_batches(sorted_df, write_shard, _DOC_LOCATION_SCHEMA)
        )
        tokens_by_shard = dict(locations_df.groupBy("shard").sum("n_tokens").collect())
        copies_df = docs.groupBy(F.expr("bigint(doc_id) AS doc_id")).agg(
            F.count("*").alias("copies")
        )
        entries_df = _with_index_part(
            locations_df.join(copies_df.where("copies > 1"), "doc_id", "left").fillna(
                {"copies": 1}
            ),
            n_parts,
        )
        written_parts_df = entries_df.groupBy("part").applyInPandas(
            lambda pdf: _write_index_part(location, pdf["part"][0], pdf), "part int"
        )
        for part in set(range(n_parts)) - {
            row.part for row in written_parts_df.collect()
        }:
            _write_index_part(
                location, part, pd.DataFrame(columns=entries_df.columns, dtype="int64")
            )
    # repartitionByRange may not produce exactly the requested number of partitions.
    shard_tokens = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=0) + 1)
    ]
    manifest = {
        "id_type": id_type,
        "index_parts": n_parts,
        "shard_tokens": shard_tokens,
    }
    with _open_atomic_output(location, _MANIFEST_FILE) as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(location)


def _write_shard(
    vocabulary: Vocabulary,
    location: str,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnArrays]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = Encoder(vocabulary)
    tokens_written = 0
    with _open_atomic_output(location, _shard_name(shard)) as file:
        for batch in slice_text_batches(chain([first_batch], batches)):
            data, byte_offsets = to_bytes_and_offsets(encoder.encode(batch["text"]))
            file.write(data.view(TOKEN_ID_DTYPE).astype(id_type))
            token_counts = np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize
            yield batch["doc_id"], np.full(
                len(batch), shard
            ), tokens_written + start_offsets(token_counts), token_counts
            tokens_written += token_counts.sum()


def _write_index_part(
    location: str, part: int, entries_pdf: pd.DataFrame
) -> pd.DataFrame:
    fingerprints = splitmix64(entries_pdf["doc_id"].to_numpy())
    perfect_hash = PerfectHash.build(fingerprints)
    slots = np.rec.fromarrays(
        [fingerprints, *(entries_pdf[name] for name in SLOT_DTYPE.names[1:])],
        dtype=SLOT_DTYPE,
    )
    with _open_atomic_output(location, _index_name(part)) as file:
        file.write(
            perfect_hash.to_bytes()
            + slots[np.argsort(perfect_hash.slots(fingerprints))].tobytes()
        )
    return pd.DataFrame({"part": [part]})


def _probe_index(
    perfect_hash: PerfectHash, slots: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the fingerprints found in the index, and their slot records."""
    slot_indices = perfect_hash.slots(fingerprints)
    match_indices = np.flatnonzero(slot_indices >= 0)
    match_indices = match_indices[
        slots["fingerprint"][slot_indices[match_indices]] == fingerprints[match_indices]
    ]
    return match_indices, slots[slot_indices[match_indices]]


def _with_index_part(df: DataFrame, n_parts: int) -> DataFrame:
    @F.pandas_udf("int")
    def get_index_part(doc_ids: pd.Series) -> pd.Series:
        return pd.Series(splitmix64(doc_ids.to_numpy()) % np.uint64(n_parts)).astype(
            "int32"
        )

    return df.withColumn("part", get_index_part("doc_id"))


def _partition_by_number(
    df: DataFrame, n_partitions: int, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Create one sorted partition per value of ``partition_col``, which ranges from 0 to ``n_partitions - 1``."""
    return df.repartitionById(n_partitions, partition_col).sortWithinPartitions(
        partition_col, *sort_cols
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.ids"


def _index_name(part: int) -> str:
    return f"index-{part:07d}.mph"


def _open_input(location: str, name: str) -> pa.NativeFile:
    file_system, folder = resolve_filesystem(location)
    return file_system.open_input_file(f"{folder}/{name}")


@contextmanager
def _open_atomic_output(location: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, folder = resolve_filesystem(location)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, f"{folder}/{name}")
