"""Simulate the quality gate for a series of runs over a backlog, in a single pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.times import MICROSECOND, time_literal, to_micros
from eventweir.operators.events import select_events
from eventweir.operators.rules import MAX_INVALID_FRACTION, ValidationReport, is_sound
from eventweir.session import map_concurrently
from eventweir.sources.warehouse import Snapshot
from eventweir.tables import DATASETS, Dataset

# One week of five-minute runs. The backlog summary size is quadratic in the run count and independent of the row count.
MAX_RUNS = 2016


@dataclass(frozen=True)
class Schedule:
    """A series of `runs` upper bounds, spaced `step` apart, following a watermark."""

    watermark: datetime
    first_bound: datetime
    step: timedelta
    runs: int

    def __post_init__(self) -> None:
        if not 1 <= self.runs <= MAX_RUNS:
            raise ValueError(f"a schedule has 1 to {MAX_RUNS} runs")

    def bound(self, run_index: int) -> datetime:
        """Return the upper bound for a zero-based run index, or the watermark for index -1."""
        return (
            self.first_bound + run_index * self.step
            if run_index >= 0
            else self.watermark
        )


@dataclass(frozen=True)
class GatedRun:
    watermark_before: datetime
    upper_bound: datetime
    passed: bool
    batches: Mapping[Dataset, ValidationReport]


def evaluate_backlog_gates(
    snapshot: Snapshot,
    schedule: Schedule,
    now: datetime,
    max_invalid_fraction: float = MAX_INVALID_FRACTION,
) -> list[GatedRun]:
    """Evaluate each run's gate. A failed run does not advance the watermark, so the next run includes its rows."""

    def summarize(dataset: Dataset) -> np.ndarray:
        return _count_rows_by_span(
            snapshot.read(dataset.landing, after=schedule.watermark),
            dataset,
            schedule,
            now,
        )

    summaries = dict(
        zip(DATASETS, map_concurrently(snapshot.spark, summarize, DATASETS))
    )
    runs, first_pending = [], 0
    for run_index in range(schedule.runs):
        window = slice(first_pending, run_index + 1)
        reports = {
            dataset: ValidationReport(
                *summary[window, window].sum(axis=(0, 1)).tolist(), failures={}
            )
            for dataset, summary in summaries.items()
        }
        passed = all(
            report.invalid_fraction <= max_invalid_fraction
            for report in reports.values()
        )
        runs.append(
            GatedRun(
                schedule.bound(first_pending - 1),
                schedule.bound(run_index),
                passed,
                reports,
            )
        )
        if passed:
            first_pending = run_index + 1
    return runs


def _count_rows_by_span(
    landing_df: DataFrame, dataset: Dataset, schedule: Schedule, now: datetime
) -> np.ndarray:
    """Return an array where `[first, last]` is the total and invalid row counts added by covering those periods.

    A valid row whose event ID is unique within its period becomes a duplicate once the window also covers
    the ID's previous or next period. By inclusion-exclusion, it adds one invalid row to each of those two
    spans and subtracts one from the combined span.
    """
    step_micros = schedule.step // MICROSECOND
    offset_micros = to_micros(F.col("ingested_at")) - to_micros(
        time_literal(schedule.first_bound)
    )
    period = F.greatest(
        F.call_function("div", offset_micros + step_micros - 1, F.lit(step_micros)),
        F.lit(0),
    )
    backlog_df = landing_df.filter(
        F.col("ingested_at") <= time_literal(schedule.bound(schedule.runs - 1))
    )
    event_counts_df = (
        select_events(backlog_df, dataset, "ingested_at")
        .select(
            "event_id", period.alias("period"), is_sound(dataset, now).alias("sound")
        )
        .groupBy("event_id", "period")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(*) > 1 OR NOT every(sound) AS invalid"),
        )
    )
    event_window = Window.partitionBy("event_id").orderBy("period")
    adjacent_periods = {
        "previous": F.lag("period").over(event_window),
        "next": F.lead("period").over(event_window),
    }
    spans_df = event_counts_df.withColumns(adjacent_periods).selectExpr("""stack(4,
            period, period, n, IF(invalid, n, 0),
            previous, period, 0L, IF(invalid, 0L, 1L),
            period, next, 0L, IF(invalid, 0L, 1L),
            previous, next, 0L, IF(invalid, 0L, -1L)
        ) AS (first, last, rows, invalid_rows)""")
    totals_df = spans_df.dropna().groupBy("first", "last").sum("rows", "invalid_rows")
    first, last, *counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    summary = np.zeros((schedule.runs, schedule.runs, 2), dtype=np.int64)
    summary[first, last] = np.column_stack(counts)
    return summary
