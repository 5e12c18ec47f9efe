"""Rebuild daily silver partitions from the landing tables. Each partition is dated by the midnight at which it ends."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import window_end, time_literal
from eventweir.operators import rules
from eventweir.operators.events import select_events
from eventweir.plans.curation import to_silver
from eventweir.sources.files import releasing_materialized
from eventweir.sources.lake import SILVER, Lake
from eventweir.sources.warehouse import Snapshot
from eventweir.tables import Dataset

_ONE_DAY = timedelta(days=1)


def rebuild_silver(
    snapshot: Snapshot,
    lake: Lake,
    dataset: Dataset,
    now: datetime,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Fully overwrite the partitions for `days`, whichever runs wrote them, and return the dataset's silver zone.

    If `days` is omitted, rebuild every day from the oldest landing row onward, since a run on any of those days may
    have written rows that are still in landing. Older partitions are left unchanged.
    """
    landing_df = read_landed_rows(snapshot, dataset, days)
    if days is None:
        first_ingest_dates = dict(
            landing_df.groupBy("dt").agg(F.min("ingested_at").cast("date")).collect()
        )
        earliest_date = min(first_ingest_dates.values(), default=date.max)
        days = [
            *first_ingest_dates,
            *(day for day in lake.days(SILVER, dataset) if day >= earliest_date),
        ]
    with releasing_materialized():
        silver_df = to_silver(
            rules.valid_rows(
                rules.apply_rules(
                    select_events(landing_df, dataset, "dt"), dataset, now, ["dt"]
                )
            )
        )
        lake.replace_days(SILVER, dataset, "rebuild", silver_df, set(days))
    return lake.read(SILVER, dataset, silver_df.schema)


def read_landed_rows(
    snapshot: Snapshot, dataset: Dataset, days: Collection[date] | None
) -> DataFrame:
    """Read landing rows for `days` (all if None) and add `dt`. The scan is bounded by the first and last day."""
    landing_df = snapshot.read(dataset.landing)
    if days:
        first_day_end, last_day_end = (
            datetime.combine(day, time.min) for day in (min(days), max(days))
        )
        landing_df = snapshot.read(
            dataset.landing, after=first_day_end - _ONE_DAY
        ).filter(F.col("ingested_at") <= time_literal(last_day_end))
    landing_df = landing_df.withColumn(
        "dt", window_end(F.col("ingested_at"), _ONE_DAY).cast("date")
    )
    return landing_df if days is None else landing_df.filter(F.col("dt").isin(*days))
