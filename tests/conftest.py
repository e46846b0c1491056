from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import write_tables
from tests.tangled import generate_edge_case_tables
from tillmark.session import build_session, session_setting
from tillmark.workspace import create_scratch_database


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        "tillmark-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Rome",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset that is large enough to train and evaluate models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "tangled"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given rows to a new data directory, leaving all other tables empty."""
    return lambda **tables: write_tables(
        Path(tmp_path_factory.mktemp("tables")), **tables
    )


@pytest.fixture
def database(spark: SparkSession) -> str:
    return create_scratch_database(spark)


@pytest.fixture
def skew_in_small(spark: SparkSession) -> Iterator[None]:
    """Force shuffle joins and lower the AQE thresholds so that small inputs trigger skew join handling."""
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with ExitStack() as stack:
        for key, value in skew_conf.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
