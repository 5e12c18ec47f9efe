"""Training jobs and queries that fit or evaluate decision trees."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.errors import DatasetRejected, NoTrainingData
from eventweir.functions.expressions import computed_once
from eventweir.functions.features import vector_from_columns
from eventweir.functions.times import time_literal
from eventweir.models import promotion
from eventweir.models.registry import load_aliased_models
from eventweir.models.tracking import TrackedRun, current_metric_columns
from eventweir.models.tree import Tree
from eventweir.operators import training_sets
from eventweir.operators.classification import (
    EMPTY_EVALUATION,
    EVALUATION_DDL,
    predicted_class,
)
from eventweir.plans import training
from eventweir.plans.staged_training import StagedTrainingRun
from eventweir.plans.training import DEFAULT_SETTINGS, TrainingSettings
from eventweir.queries.datasets import PINNED_TIME
from eventweir.queries.workspace import resolve_output_dir, create_scratch_warehouse
from eventweir.session import create_local_df, run_concurrently
from eventweir.sources.warehouse import open_tables
from eventweir.tables import CURATED_TABLES, DATASETS, MODEL_VERSIONS, RUN_METRICS

log = logging.getLogger(__name__)

TOP_FEATURES = 15


def training_job(
    spark: SparkSession, data_dir: str, *, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a tree, register it as the candidate, and return its validation and test metrics."""
    result = training.train(
        create_scratch_warehouse(spark, data_dir, *CURATED_TABLES, MODEL_VERSIONS),
        settings,
    )
    return create_local_df(
        spark,
        (
            {"split": split, **result.summary(), **metrics}
            for split, metrics in result.evaluation.items()
        ),
        f"split string, frame_rows bigint, model_version string, {EVALUATION_DDL}, tree_depth int, n_leaves int",
    )


def staged_training_job(
    spark: SparkSession, data_dir: str, *, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the six training stages. If dataset validation fails, no model is fitted and the status is `rejected`."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *CURATED_TABLES, MODEL_VERSIONS
    )
    staged_run = StagedTrainingRun(warehouse, f"{warehouse.root}/stages", settings)
    try:
        stage_results = staged_run.run_all()
        split_sizes = {
            f"{name}_rows": size
            for name, size in stage_results["split"]["sizes"].items()
        }
        outcome = {"status": "registered", **split_sizes, **stage_results["register"]}
    except DatasetRejected as error:
        log.warning("the training set was rejected: %s", error)
        outcome = {"status": "rejected"}
    validation_report = staged_run.result("validate")
    return create_local_df(
        spark,
        [
            {
                "frame_rows": validation_report["n_rows"],
                "positive_fraction": validation_report["positive_fraction"],
                **outcome,
            }
        ],
        """frame_rows bigint, positive_fraction double, status string, train_rows bigint, validation_rows bigint,
        test_rows bigint, test_accuracy double, test_roc_auc double, model_version string""",
    )


def training_provenance_job(
    spark: SparkSession,
    data_dir: str,
    *,
    git_sha: str | None = "0a1b2c3",
    min_rows: int = 100,
    max_class_share: float = 0.95,
) -> DataFrame:
    """Run direct and then staged training, and return the code version, data lineage and metrics each run logged.

    The runs must match except for the model version. A run with no data, or that fails dataset validation, is omitted.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, *CURATED_TABLES, MODEL_VERSIONS
    )
    settings = replace(
        DEFAULT_SETTINGS,
        git_sha=git_sha,
        min_rows=min_rows,
        max_class_share=max_class_share,
    )
    staged_run = StagedTrainingRun(warehouse, f"{warehouse.root}/stages", settings)
    trainers = {
        "direct": lambda: training.train(warehouse, settings).run.run_id,
        "staged": lambda: staged_run.run_all()["register"]["run_id"],
    }
    runs = []
    for mode, train in trainers.items():
        try:
            run = TrackedRun(warehouse, train())
            runs.append(
                {
                    "path": mode,
                    "run_id": run.run_id,
                    "frame_rows": run.logged("dataset_version")["n_rows"],
                }
            )
        except (DatasetRejected, NoTrainingData) as error:
            log.warning("the %s run registered nothing: %s", mode, error)
    registered_df = create_local_df(
        spark, runs, "path string, run_id string, frame_rows bigint"
    ).join(warehouse.read(MODEL_VERSIONS), "run_id")
    metrics_df = current_metric_columns(
        warehouse.read(RUN_METRICS), ["test_accuracy", "test_roc_auc"]
    )
    return registered_df.join(metrics_df, "run_id").selectExpr(
        "path",
        "version AS model_version",
        "array_contains(aliases, 'candidate') AS is_candidate",
        "frame_rows",
        "tags.git_sha",
        "tags.dataset_fingerprint",
        "test_accuracy",
        "test_roc_auc",
        "tags.test_accuracy AS accuracy_tag",
        "tags.test_roc_auc AS roc_auc_tag",
    )


def tree_fit_and_score(
    spark: SparkSession, data_dir: str, *, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit and save a tree, then score every row of the training frame with the reloaded model."""
    warehouse = create_scratch_warehouse(spark, data_dir, *CURATED_TABLES)
    training_set = training.prepare_from(warehouse.snapshot(), settings)
    run = training.start_run(warehouse, training_set)
    run.log(model=training.model_document(training.fit(training_set.split, settings)))
    loaded_tree = Tree.from_records(run.logged("model")["nodes"])

    passthrough_columns = ("label_event_id", "target", "split")
    examples_df = training_set.split.rows.select(
        *passthrough_columns, vector_from_columns().alias("vector")
    )
    scored_df = examples_df.select(
        *passthrough_columns,
        computed_once(loaded_tree.leaf(F.col("vector")).alias("leaf")),
    )
    return scored_df.select(*passthrough_columns, "leaf.*").withColumn(
        "prediction", predicted_class(F.col("probability"))
    )


def learned_feature_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a tree, rank the features by normalized impurity decrease, and write the ranking as CSV."""
    training_set = training.prepare_from(open_tables(spark, data_dir), settings)
    importances = training.fit(training_set.split, settings).importances()
    ranking_df = create_local_df(
        spark,
        (
            {
                "feature": name,
                "importance": importance,
                "importance_rank": rank,
                "top_15": rank <= TOP_FEATURES,
            }
            for rank, (name, importance) in enumerate(importances.items(), start=1)
        ),
        "feature string, importance double, importance_rank int, top_15 boolean",
    )
    ranking_df.coalesce(1).write.csv(
        f"{resolve_output_dir(spark, output_dir)}/importances.csv", header=True
    )
    return ranking_df.withColumn(
        "frame_rows", F.lit(training_set.version.n_rows).cast("bigint")
    )


def tree_depth_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    depths: Sequence[int] = (2, 4, 8, 12),
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare maximum tree depths on the same split, and select the one with the best validation ROC AUC."""
    return create_local_df(
        spark,
        training.compare_depths(
            create_scratch_warehouse(spark, data_dir, *CURATED_TABLES), settings, depths
        ),
        """max_depth int, frame_rows bigint, tree_depth int, n_leaves int, validation_accuracy double,
        validation_roc_auc double, test_accuracy double, test_roc_auc double, chosen boolean""",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, *, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a new candidate and promote it to champion only if its logged metrics meet the promotion criteria."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *CURATED_TABLES, MODEL_VERSIONS, RUN_METRICS
    )
    result = training.train(warehouse, settings)
    decision = promotion.promote(
        warehouse,
        "retraining",
        model_name=settings.model_name,
        version=result.model_version,
    )
    return create_local_df(
        spark,
        [
            {
                "frame_rows": result.dataset.n_rows,
                "new_version": result.model_version,
                **decision.asDict(),
            }
        ],
        """frame_rows bigint, new_version string, champion_before string, champion_accuracy double,
        test_accuracy double, test_roc_auc double, approved boolean, champion_after string""",
    )


def pinned_retraining(
    spark: SparkSession, data_dir: str, *, as_of: datetime = PINNED_TIME
) -> DataFrame:
    """Train twice with the same `as_of` to show that the fingerprint and metrics are reproducible as the tables grow.

    The first attempt reads only rows up to `as_of`. The second reads the full tables in a different row
    order, and reuses only the settings logged by the first.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, *CURATED_TABLES)
    tables = warehouse.snapshot()
    cutoff = time_literal(as_of)
    as_of_dfs = (
        tables.read(dataset.curated).filter(F.col(dataset.time_column) <= cutoff)
        for dataset in DATASETS
    )
    baseline = training.prepare(*as_of_dfs, TrainingSettings(as_of=as_of))
    settings = TrainingSettings.from_json(
        training.start_run(warehouse, baseline).logged("settings")
    )
    reordered_dfs = [
        tables.read(table).repartition("event_id") for table in CURATED_TABLES
    ]

    def fit_and_evaluate(data: training.TrainingSet) -> dict[str, Any]:
        tree = training.fit(data.split, data.settings)
        metrics = training.quality_metrics(*training.evaluate([tree], data.split))
        return {
            "frame_rows": data.version.n_rows,
            "fingerprint": data.version.fingerprint,
            **tree.shape,
            **metrics,
        }

    results = run_concurrently(
        spark,
        lambda: fit_and_evaluate(baseline),
        lambda: fit_and_evaluate(training.prepare(*reordered_dfs, settings)),
    )
    return create_local_df(
        spark,
        (
            {"attempt": attempt_no, **result}
            for attempt_no, result in enumerate(results, start=1)
        ),
        """attempt int, frame_rows bigint, fingerprint string, n_leaves int, test_accuracy double,
        test_roc_auc double, test_log_loss double""",
    )


def champion_vs_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every model's champion and candidate on the current training frame in a single pass."""
    tables = open_tables(spark, data_dir)
    features_df, labels_df = map(tables.read, CURATED_TABLES)
    models = load_aliased_models(tables.read(MODEL_VERSIONS))
    examples_df = training_sets.complete_examples(
        training_sets.label_spine(labels_df), features_df
    )
    metrics = training.measure([model.tree for model in models.values()], examples_df)
    return create_local_df(
        spark,
        (
            {
                "model_name": name,
                "alias": alias,
                "version": model.version,
                **metrics.get((index,), EMPTY_EVALUATION),
            }
            for index, ((name, alias), model) in enumerate(models.items())
        ),
        f"model_name string, alias string, version string, {EVALUATION_DDL}",
    )
