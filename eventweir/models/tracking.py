"""Tracking of training runs: parameters, metrics and artifacts."""

from __future__ import annotations

import subprocess
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import utc_now
from eventweir.operators.classification import METRIC_NAMES
from eventweir.operators.keyed import last_per_key
from eventweir.operators.split import TEST, VALIDATION
from eventweir.sources import files
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.tables import RUN_METRICS

QUALITY_METRICS = tuple(
    f"{split}_{name}" for split in (VALIDATION, TEST) for name in METRIC_NAMES
)
LOGGED_METRICS = (*QUALITY_METRICS, "fit_seconds", "training_duration_seconds")

# When a run logs a metric more than once, the last row in this sort order holds the current value.
_LOG_ORDER = ("step", "logged_at", "metric_value")


@dataclass(frozen=True)
class TrackedRun:
    """A training run whose artifacts are stored as JSON files in a per-run directory."""

    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def folder(self) -> str:
        return f"{self.warehouse.root}/training_runs/{self.run_id}"

    def log(self, **artifacts: Any) -> None:
        for name, artifact in artifacts.items():
            files.write_json(
                self.warehouse.spark, f"{self.folder}/{name}.json", artifact
            )

    def logged(self, name: str) -> Any:
        return files.read_json(self.warehouse.spark, f"{self.folder}/{name}.json")


def code_revision() -> str:
    """Return the HEAD commit of the Git checkout containing this library, or `unknown` if unavailable."""
    try:
        command = ["git", "-C", str(Path(__file__).parent), "rev-parse", "HEAD"]
        return subprocess.run(
            command, capture_output=True, text=True, check=True, timeout=10
        ).stdout.strip()
    except (OSError, subprocess.SubprocessError):
        return "unknown"


def log_metrics(
    transaction: Transaction, metrics_by_run: Mapping[str, Mapping[str, float | None]]
) -> None:
    """Append metrics to the metrics table. Undefined values, such as single-class AUC, are stored as NaN."""
    metadata = {"step": 0, "logged_at": utc_now()}
    transaction.append_local(
        RUN_METRICS,
        (
            {
                "run_id": run_id,
                "metric_name": name,
                "metric_value": float("nan") if value is None else value,
                **metadata,
            }
            for run_id, metrics in metrics_by_run.items()
            for name, value in metrics.items()
        ),
    )


def current_metric_maps(metrics_df: DataFrame) -> DataFrame:
    """Return one row per run with `metrics`, a map from metric name to latest value."""
    latest_df = last_per_key(metrics_df, ["run_id", "metric_name"], _LOG_ORDER)
    entries = F.sort_array(F.collect_list(F.struct("metric_name", "metric_value")))
    return latest_df.groupBy("run_id").agg(F.map_from_entries(entries).alias("metrics"))


def current_metric_columns(
    metrics_df: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Pivot the latest values of the given metrics to one row per run. Metrics never logged are null."""
    latest = f"max(struct({', '.join(_LOG_ORDER)}))"
    return metrics_df.groupBy("run_id").agg(
        *(
            F.expr(
                f"({latest} FILTER (WHERE metric_name = '{name}')).metric_value AS {name}"
            )
            for name in metric_names
        )
    )
