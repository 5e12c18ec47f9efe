"""Tests for streaming jobs across micro-batches, redelivery and shutdowns. The malformed payloads are synthetic."""

from __future__ import annotations

import base64
import json
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from eventweir.session import create_local_df
from eventweir.sources import topics
from eventweir.tables import (
    TOPIC_MESSAGES,
    Table,
)
from tests import builders as build
from tests.builders import at_hour, values
from tests.comparison import run_sql


class AppendableStream:
    """A Parquet-backed streaming source that tests can append rows to between runs."""

    def __init__(self, spark: SparkSession, folder: Path, table: Table) -> None:
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._table = table
        self.stream = spark.readStream.schema(table.ddl).parquet(self._folder)

    def add(self, *rows: dict) -> None:
        create_local_df(self._spark, rows, self._table.ddl).write.mode(
            "append"
        ).parquet(self._folder)


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda table: AppendableStream(spark, tmp_path / table.name, table)


def test_kafka_records_map_to_topic_messages_schema(spark):
    records_df = spark.sql(
        """SELECT binary('k') AS key, binary('v') AS value, 'labels.v1' AS topic, 3 AS partition,
        4L AS offset, TIMESTAMP '2025-03-11 02:00:00+01:00' AS timestamp"""
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.dtypes == create_local_df(spark, [], TOPIC_MESSAGES.ddl).dtypes
    assert messages_df.first() == ("labels.v1", 3, 4, "k", b"v", at_hour(1))
    assert (
        topics.kafka_options("broker", 500, 8)["subscribe"] == "features.v1,labels.v1"
    )
