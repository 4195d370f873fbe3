"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from pixledger.schemas import DATASET_TABLES
from pixledger.session import start_session
from tests.odd_dataset import write_edge_case_dataset
from tests.support import append_to_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session configured to expose time zone and partitioning bugs.

    The session time zone observes daylight saving time, and shuffle partition coalescing is disabled so that
    small inputs exercise the same code paths as large groups.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a sample dataset large enough for assertions on proportions and accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return the path to an edge-case dataset with nulls, duplicates, ties and near matches."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in DATASET_TABLES:
        append_to_table(data_dir, table_name, [])
    return str(data_dir)
