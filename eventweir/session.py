"""SparkSession defaults and helpers for running Spark jobs from the driver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and verbosity, not results.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SETTINGS_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("eventweir").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    if master and master.startswith("local"):
        # Let Python workers import the library from any working directory, even if it is not installed.
        builder.config(
            "spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string such as `a int, b string` into a schema."""
    return StructType.fromDDL(ddl)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver. Missing columns are filled with nulls."""
    schema = parse_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` in a thread pool to run independent Spark actions. Errors are raised after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Call independent functions concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda func: func(), funcs)


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Contexts may nest or overlap across threads. The setting is reference-counted and unset when the last one exits.
    """
    with _SETTINGS_LOCK:
        is_managed = (
            _SETTING_REF_COUNTS[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, value)
            _SETTING_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            if is_managed:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    # Without this, a small batch keeps all its shuffle partitions and is written as that many tiny files.
    with unless_set(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
