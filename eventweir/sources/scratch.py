"""Temporary tables scoped to a single processing step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.session import unless_set
from eventweir.sources.files import (
    StagingPath,
    WriteResult,
    get_shared_dir,
    write_parquet,
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Manages temporary tables in the shared directory. They survive executor loss and are deleted on context exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: dict[DataFrame | StagingPath, StagingPath] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        while self._tables:
            self._tables.popitem()[1].discard()

    def keep(self, df: DataFrame) -> WriteResult:
        """Materialize a DataFrame as Parquet. Its shuffle files are not read again, so Spark may clean them up."""
        staging = StagingPath(self._spark, get_shared_dir(self._spark), "rows")
        self._tables[staging] = staging
        with unless_set(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            write_result = write_parquet(df, staging.path)
        self._tables[write_result.rows] = self._tables.pop(staging)
        return write_result

    def release(self, df: DataFrame) -> None:
        """Delete a table returned by `keep` before the context exits."""
        self._tables.pop(df).discard()
