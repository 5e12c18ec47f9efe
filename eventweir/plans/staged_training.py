"""A six-stage training pipeline. Stages communicate only through files, so each can run as a separate job.

Each stage writes to a new subdirectory and then publishes `<stage>.json`, a manifest of its outputs. A stage
whose manifest exists is complete and is not rerun.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from eventweir.errors import DatasetRejected, EventweirError
from eventweir.models.tracking import TrackedRun
from eventweir.models.tree import Tree
from eventweir.operators import training_sets
from eventweir.operators.split import Split
from eventweir.plans import training
from eventweir.plans.training import DEFAULT_SETTINGS, TrainingSettings
from eventweir.sources import files
from eventweir.sources.warehouse import Warehouse
from eventweir.tables import CURATED_TABLES

STAGES = ("load", "validate", "split", "train", "evaluate", "register")

Document = dict[str, Any]


class StagedTrainingRun:
    """A training run whose stage outputs are stored in `folder`. Settings used by `load` apply to all later stages."""

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        settings: TrainingSettings = DEFAULT_SETTINGS,
    ) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = files.qualify_path(self._spark, str(folder))
        self._initial_settings = settings

    def run(self, stage: str) -> Document:
        """Run a stage unless it is already complete. From `validate` onward, a failed gate raises `DatasetRejected`."""
        if STAGES.index(stage) > STAGES.index("validate"):
            self._require_valid_dataset()
        if not files.exists(self._spark, self._document_path(stage)):
            run_stage: Callable[[], Document] = getattr(self, f"_{stage}")
            files.publish_json(self._spark, self._document_path(stage), run_stage())
        if stage == "validate":
            self._require_valid_dataset()
        return self.result(stage)

    def run_all(self) -> dict[str, Document]:
        return {stage: self.run(stage) for stage in STAGES}

    def result(self, stage: str) -> Document:
        """Return the manifest of a completed stage."""
        if not files.exists(self._spark, self._document_path(stage)):
            raise EventweirError(f"stage {stage} has not finished in {self._folder}")
        return files.read_json(self._spark, self._document_path(stage))

    def _load(self) -> Document:
        readings_df, labels_df = map(self._warehouse.snapshot().read, CURATED_TABLES)
        path = files.make_unique_path(self._folder, "frame")
        frame = training.write_frame(
            readings_df, labels_df, self._initial_settings, path
        )
        return {
            "run_id": uuid.uuid4().hex,
            "settings": asdict(frame.settings),
            "frame": path,
            "dropped_labels": frame.dropped_labels,
            "dataset_version": training_sets.dataset_version(frame.rows).as_json(),
        }

    def _validate(self) -> Document:
        settings = self._settings()
        thresholds = {
            "min_rows": settings.min_rows,
            "max_class_share": settings.max_class_share,
        }
        return training_sets.gate_report(self._frame(), **thresholds).as_json()

    def _split(self) -> Document:
        folder = files.make_unique_path(self._folder, "sets")
        split = training.write_split(
            training.split_frame(self._frame(), self._settings()), folder
        )
        return {"sets": f"{folder}/rows", "sizes": split.sizes}

    def _train(self) -> Document:
        split = self._sets()
        settings = self._settings()
        start_time = time.monotonic()
        tree = training.fit(split, settings)
        fit_seconds = time.monotonic() - start_time
        path = f"{files.make_unique_path(self._folder, 'model')}.json"
        files.write_json(self._spark, path, training.model_document(tree))
        return {"model": path, "fit_seconds": fit_seconds, **tree.shape}

    def _evaluate(self) -> Document:
        tree = self._saved_tree()
        (evaluation,) = training.evaluate([tree], self._sets())
        return {"evaluation": evaluation, "importances": tree.importances()}

    def _register(self) -> Document:
        load_result = self.result("load")
        tree = self._saved_tree()
        evaluation = self.result("evaluate")["evaluation"]
        run = TrackedRun(self._warehouse, load_result["run_id"])
        dataset_version = load_result["dataset_version"]
        run.log(
            settings=load_result["settings"],
            dataset_version=dataset_version,
            split_sizes=self.result("split")["sizes"],
        )
        training.log_outcome(run, tree, evaluation)
        metrics = {
            **training.quality_metrics(evaluation),
            "fit_seconds": self.result("train")["fit_seconds"],
        }
        model_version = training.register(
            run, self._settings(), dataset_version["fingerprint"], tree, metrics
        )
        return {"run_id": run.run_id, "model_version": model_version, **metrics}

    def _require_valid_dataset(self) -> None:
        if problems := self.result("validate")["problems"]:
            raise DatasetRejected("; ".join(problems.values()))

    def _settings(self) -> TrainingSettings:
        return TrainingSettings.from_json(self.result("load")["settings"])

    def _frame(self) -> DataFrame:
        return self._spark.read.parquet(self.result("load")["frame"])

    def _sets(self) -> Split:
        split_result = self.result("split")
        return Split(
            self._spark.read.parquet(split_result["sets"]), split_result["sizes"]
        )

    def _saved_tree(self) -> Tree:
        return Tree.from_records(
            files.read_json(self._spark, self.result("train")["model"])["nodes"]
        )

    def _document_path(self, stage: str) -> str:
        return f"{self._folder}/{stage}.json"
