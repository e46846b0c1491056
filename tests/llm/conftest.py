from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.support import make_edge_case_documents
from tests.support import Record
from tillmark.llm.tokens import Vocabulary
from tillmark.session import session_setting

# Every test corpus includes extra columns whose names collide with the operators' intermediate columns.
_CONFLICTING_COLUMNS = "count size name value node label start end kind score found fingerprint copies weight row mixed_id".split()
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(_CONFLICTING_COLUMNS, pa.string())
)


@pytest.fixture(scope="session")
def corpus_of(
    tmp_path_factory: pytest.TempPathFactory,
) -> Callable[[list[Record]], str]:
    """Return a factory that writes documents to a new data directory."""

    def write_corpus(records: list[Record]) -> str:
        output_dir = tmp_path_factory.mktemp("corpus")
        rows = [
            dict.fromkeys(_CONFLICTING_COLUMNS, "extra") | record for record in records
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, _SCHEMA), output_dir / "documents.parquet"
        )
        return str(output_dir)

    return write_corpus


@pytest.fixture(scope="session")
def odd_corpus(corpus_of: Callable[[list[Record]], str]) -> str:
    return corpus_of(make_edge_case_documents())


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as they would at scale."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str], list[int]]:
    """Return a function that computes reference token ids by running the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_str(Vocabulary.load(0).definition)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
