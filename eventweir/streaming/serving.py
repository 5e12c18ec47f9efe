"""Streaming job that scores requests with hot-swappable models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.errors import ModelUnavailable
from eventweir.functions.times import time_literal
from eventweir.models.registry import CHAMPION, SERVED_MODEL, Model, load_model
from eventweir.plans import scoring
from eventweir.plans.prediction_events import PREDICTION_OUTBOX
from eventweir.sources.warehouse import Transaction, Warehouse
from eventweir.streaming.runner import StreamJob, commit_each_batch
from eventweir.tables import MODEL_VERSIONS, SERVED_PREDICTIONS

log = logging.getLogger(__name__)


class ModelRouter:
    """Route requests to models by arrival time. `alias` is the default; `swaps` maps cutover times to other aliases.

    Aliases are resolved on every micro-batch, so a promotion takes effect without a restart. If an alias
    fails to load (e.g. due to signature drift), the router falls back to the last model loaded for that alias
    or, if there is none, to the model it was scheduled to replace.
    """

    def __init__(
        self,
        model_name: str = SERVED_MODEL,
        alias: str = CHAMPION,
        swaps: Mapping[datetime, str] | None = None,
    ) -> None:
        self._model_name = model_name
        self._aliases_from = {datetime.min: alias, **(swaps or {})}
        self._loaded: dict[str, Model] = {}

    def refresh(self, versions_df: DataFrame) -> scoring.Routing:
        for alias in set(self._aliases_from.values()):
            try:
                self._loaded[alias] = load_model(versions_df, self._model_name, alias)
            except (ModelUnavailable, PySparkException) as error:
                log.warning(
                    "the %s was not loaded, so the previous model stays: %s",
                    alias,
                    error,
                )
        return [
            (F.col("received_at") >= time_literal(start), self._loaded[alias])
            for start, alias in sorted(self._aliases_from.items(), reverse=True)
            if alias in self._loaded
        ]


def build_scoring_job(
    warehouse: Warehouse,
    requests_df: DataFrame,
    router: ModelRouter,
    *,
    name: str = "scoring",
) -> StreamJob:
    """Build a job that scores raw and entity requests.

    Each micro-batch commits its predictions, outbox events and unscored requests atomically.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        scoring.answer_and_store(
            transaction,
            batch_df,
            router.refresh(transaction.snapshot.read(MODEL_VERSIONS)),
        )

    output_tables = [SERVED_PREDICTIONS, PREDICTION_OUTBOX, scoring.UNSCORED_REQUESTS]
    return StreamJob(
        warehouse,
        name,
        requests_df,
        commit_each_batch(warehouse, process_batch, output_tables),
    )
