from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventweir.session import build_session
from eventweir.thresholds import LARGE_TABLE_BYTES, SPLIT_ROWS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session with thresholds low enough to exercise the hot-key and large-table code paths."""
    session = spark.newSession()
    session.conf.set(SPLIT_ROWS.setting, 12)
    session.conf.set(LARGE_TABLE_BYTES.setting, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
