"""Look up queries by name and register tables as SQL views for ad hoc queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventweir.models.rollback import RESCORED_PREDICTIONS
from eventweir.operators.events import select_events, flatten
from eventweir.plans import online_store
from eventweir.plans.run_records import fold_updates
from eventweir.plans.scoring import UNSCORED_REQUESTS
from eventweir.queries import (
    curation,
    datasets,
    drills,
    estimates,
    learning,
    messages,
    online,
    quality,
    registry,
    retrieval,
    runs,
    scoring,
    serving,
    streams,
)
from eventweir.sources.warehouse import Snapshot
from eventweir.streaming.ingest import INGEST_LEDGER, read_dead_letters
from eventweir.tables import EXPORTED_TABLES, FEATURES, RUN_UPDATES, TRAINING_RECORDS

Query = Callable[[SparkSession, str], DataFrame]

_DATA_MODULES = (messages, streams, quality, curation, runs, drills, retrieval, online)
_MODEL_MODULES = (datasets, learning, registry, scoring, serving, estimates)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take a session and a data directory, keyed by name."""
    return {
        name: function
        for module in (*_DATA_MODULES, *_MODEL_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def create_views(snapshot: Snapshot) -> list[str]:
    """Register temporary views for the tables, plus `curated_features_flat` for the flattened curated readings."""
    tables = (
        *EXPORTED_TABLES,
        TRAINING_RECORDS,
        RESCORED_PREDICTIONS,
        UNSCORED_REQUESTS,
        INGEST_LEDGER,
    )
    views = {
        **{table.name: snapshot.read(table) for table in tables},
        "curated_features_flat": flatten(
            select_events(snapshot.read(FEATURES.curated), FEATURES)
        ),
        "online_features": online_store.as_columns(online_store.read_store(snapshot)),
        "run_records": fold_updates(snapshot.read(RUN_UPDATES)),
        "dead_letters": read_dead_letters(snapshot),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
