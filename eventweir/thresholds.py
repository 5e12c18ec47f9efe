"""Size thresholds for choosing an execution strategy. Each is a Spark session config, and none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

_MIB = 2**20


@dataclass(frozen=True)
class Threshold:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of `df`, or the default if unset."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Keys or ranges with fewer rows than this are not worth splitting.
SPLIT_ROWS = Threshold("spark.eventweir.splitRows", 20_000)
# Tables larger than this are pre-filtered by the batch's join keys before the join.
LARGE_TABLE_BYTES = Threshold("spark.eventweir.largeTableBytes", 256 * _MIB)
# Minimum document count used to size the link and pair batches in passage search.
DOCUMENTS_PER_BATCH = Threshold("spark.eventweir.portionDocuments", 250_000)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark's planner uses to choose broadcast joins. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
