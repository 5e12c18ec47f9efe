"""Helpers for small JSON documents and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import errno
import json
import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import date
from threading import Lock, Thread
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventweir.errors import EventweirError

SHARED_DIR_SETTING = "spark.checkpoint.dir"
OBSERVATION_WAIT_SECONDS = 5
# File systems where rename is atomic and fails if the destination exists.
ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "ofs", "abfs", "abfss")

_DEFERRED_RELEASES: ContextVar[list[StagingPath] | None] = ContextVar(
    "released_later", default=None
)
_PRIVATE_RENAME_LOCK = Lock()


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame backed by the output files of a completed write, and its row count."""

    rows: DataFrame
    count: int


def make_unique_path(folder: str, prefix: str) -> str:
    """Return a unique, UUID-suffixed path under `folder`."""
    return f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared scratch directory."""
    return make_unique_path(get_shared_dir(spark), purpose)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, as configured by `spark.checkpoint.dir`.

    If no checkpoint directory is set, a cluster falls back to its SQL warehouse directory, which is also shared.
    Local mode falls back to Spark's local directory, since all tasks share one disk.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        parent_dir = spark.conf.get("spark.sql.warehouse.dir")
        if spark.sparkContext.master.partition("[")[0] == "local":
            parent_dir = spark.conf.get("spark.local.dir", tempfile.gettempdir()).split(
                ","
            )[0]
        shared_dir = f"{parent_dir}/eventweir-{spark.sparkContext.applicationId}"
    return shared_dir


def write_parquet(
    rows: DataFrame, path: str, mode: str = "errorifexists"
) -> WriteResult:
    """Write a DataFrame to Parquet and read it back, which truncates its lineage."""
    (count,) = write_with_metrics(
        rows, path, "parquet", mode, F.expr("count(*) AS rows")
    )
    return WriteResult(rows.sparkSession.read.schema(rows.schema).parquet(path), count)


def write_with_metrics(
    rows: DataFrame,
    path: str,
    file_format: str,
    mode: str,
    *metrics: Column,
    partition_by: list[str] | None = None,
) -> Sequence[Any]:
    """Write a DataFrame, optionally partitioned, and return the aggregate `metrics` observed during the write.

    Spark delivers observed metrics through its listener bus, which drops events under load, so waiting for them
    could block forever. After a timeout, the metrics are computed from the written files instead.
    """
    observation, observed_metrics = Observation(), []
    rows.observe(observation, *metrics).write.save(
        path, file_format, mode, partition_by
    )
    metrics_thread = Thread(
        target=lambda: observed_metrics.append(tuple(observation.get.values())),
        daemon=True,
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_WAIT_SECONDS)
    if observed_metrics:
        return observed_metrics[0]
    return (
        rows.sparkSession.read.load(path, file_format, rows.schema)
        .agg(*metrics)
        .collect()[0]
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory so a plan can reuse it without recomputation."""
    return materialize_with_count(rows).rows


def materialize_with_count(rows: DataFrame) -> WriteResult:
    """Materialize a DataFrame and return it with its row count."""
    staging = StagingPath(rows.sparkSession, get_shared_dir(rows.sparkSession), "rows")
    if (staging_paths := _DEFERRED_RELEASES.get()) is not None:
        staging_paths.append(staging)
    return write_parquet(rows, staging.path)


@contextmanager
def releasing_materialized() -> Iterator[None]:
    """Delete all data materialized in this context on exit. Lazy results that read it must not outlive the context."""
    staging_paths: list[StagingPath] = []
    token = _DEFERRED_RELEASES.set(staging_paths)
    try:
        yield
    finally:
        _DEFERRED_RELEASES.reset(token)
        for staging in staging_paths:
            staging.discard()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def to_json(document: Any) -> str:
    """Serialize a document to JSON, formatting dates and timestamps as ISO 8601."""
    return json.dumps(document, indent=2, default=_to_iso_string)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(to_json(document).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> bool:
    """Atomically write a JSON document unless `path` exists. Returns True for at most one concurrent writer."""
    staging = StagingPath(spark, path.rpartition("/")[0], ".draft")
    try:
        write_json(spark, f"{staging.path}/document", document)
        return rename_if_absent(spark, f"{staging.path}/document", path)
    finally:
        staging.discard()


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Atomically rename a file or non-empty directory. Return False if `path` is missing or `new_path` exists.

    Object stores lack atomic rename, so two concurrent writers could both succeed. They are rejected unless the
    destination is under the shared scratch directory, where each path is owned by a single process.
    """
    fs, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    scheme = _scheme(fs, target.getParent())
    if scheme == fs.getUri().getScheme() == "file":
        return _rename_local(source.toUri().getPath(), target.toUri().getPath())
    if scheme in ATOMIC_RENAME_SCHEMES:
        return _rename_atomically(spark, source, target)
    if not qualify_path(spark, new_path).startswith(
        f"{qualify_path(spark, get_shared_dir(spark))}/"
    ):
        raise EventweirError(
            f"{new_path} is on {scheme}, where a rename cannot keep two writers apart"
        )
    with _PRIVATE_RENAME_LOCK:
        return fs.exists(source) and not fs.exists(target) and fs.rename(source, target)


class StagingPath:
    """A unique temporary path owned by this process. These are the only paths the process may delete."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str) -> None:
        self._spark = spark
        self.path = make_unique_path(folder, prefix)

    def discard(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _scheme(fs: Any, folder: Any) -> str:
    """Return the URI scheme of the file system backing `folder`, after resolving any mount table."""
    return fs.resolvePath(folder).toUri().getScheme()


def _rename_local(source: str, target: str) -> bool:
    """Rename a local path. Files use a hard link because `os.rename` overwrites files, but not non-empty directories."""
    try:
        if os.path.isdir(source):
            os.rename(source, target)
        else:
            os.link(source, target)
            os.unlink(source)
    except OSError as error:
        if error.errno in (errno.EEXIST, errno.ENOTEMPTY, errno.ENOENT):
            return False
        raise
    return True


def _rename_atomically(spark: SparkSession, source: Any, target: Any) -> bool:
    """Rename with `FileContext`, which unlike `FileSystem` never nests the source in an existing target directory."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_context = hadoop.FileContext.getFileContext(
        source.getFileSystem(hadoop_conf).getUri(), hadoop_conf
    )
    try:
        file_context.rename(
            source,
            target,
            spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0),
        )
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "FileAlreadyExistsException",
            "FileNotFoundException",
        ):
            return False
        raise
    return True


def _get_fs_and_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_iso_string(value: Any) -> str:
    if isinstance(value, date):
        return value.isoformat()
    raise TypeError(f"{type(value).__name__} has no JSON form")
