"""Shared helpers for CLI commands."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventweir.errors import EventweirError
from eventweir.functions.times import naive_utc
from eventweir.sources.files import to_json
from eventweir.sources.topics import TopicNames
from eventweir.sources.warehouse import Warehouse
from eventweir.tables import Table, require_columns

# Exit codes. 2 is reserved for usage errors; REJECTED means a quality gate or the promotion criteria failed.
DONE, FAILED, REJECTED = 0, 1, 3

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int]
AddCommand = Callable[[str, Command], argparse.ArgumentParser]


def open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, arguments.folder)
    if not warehouse.snapshot().version:
        raise EventweirError(f"{warehouse.root} is no warehouse; start one with `init`")
    return warehouse


def read_input(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files, validate them against the schema of `table` and select its columns."""
    df = spark.read.parquet(path)
    require_columns(df, table.ddl, path)
    return df.select(table.schema.names)


def add_topic_options(parser: argparse.ArgumentParser) -> None:
    for topic in fields(TopicNames):
        option = f"--{topic.name.replace('_', '-')}-topic"
        parser.add_argument(
            option,
            default=topic.default,
            metavar="NAME",
            help=f"default: {topic.default}",
        )


def topic_names(arguments: Arguments) -> TopicNames:
    return TopicNames(
        *(getattr(arguments, f"{topic.name}_topic") for topic in fields(TopicNames))
    )


def utc_time(text: str) -> datetime:
    return naive_utc(datetime.fromisoformat(text))


def report_result(result: Any, accepted: bool = True) -> int:
    """Print a command's result as JSON and return its exit code."""
    print(to_json(result))
    return DONE if accepted else REJECTED
