"""Training set queries: label spine, training frame, versioning, validation and splitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.feature_view import READINGS
from eventweir.functions.features import feature_columns, is_complete
from eventweir.functions.times import time_literal
from eventweir.operators import training_sets
from eventweir.plans import training
from eventweir.plans.training import DEFAULT_SETTINGS, TrainingSettings
from eventweir.queries.workspace import EXPORT_TIME, resolve_output_dir, read
from eventweir.session import create_local_df
from eventweir.sources import files
from eventweir.sources.warehouse import open_tables
from eventweir.tables import CURATED_LABELS, CURATED_TABLES

PINNED_TIME = datetime(2025, 3, 10)


def label_spine_newest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = PINNED_TIME,
    max_rows: int = 200_000,
) -> DataFrame:
    """Return the latest `max_rows` labels (0 for all) up to `as_of`, ranked by recency. Raise if there are none."""
    spine_df = training_sets.label_spine(read(spark, data_dir, CURATED_LABELS), as_of)
    training_sets.require_labels(spine_df)
    latest_df = training_sets.newest_labels(spine_df, max_rows)
    return latest_df.select(
        "label_event_id", "recency", "entity_id", "event_timestamp", "target"
    )


def training_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the leakage-free training table of labels joined to complete point-in-time features."""
    features_df, labels_df = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    output_path = resolve_output_dir(spark, output_dir)
    frame = training.write_frame(
        features_df, labels_df, settings, f"{output_path}/rows"
    )
    files.write_json(
        spark,
        f"{output_path}/report.json",
        {"rows": frame.count, "dropped_labels": frame.dropped_labels},
    )
    return frame.rows


def dataset_version(
    spark: SparkSession,
    data_dir: str,
    *,
    pins: Sequence[datetime] = (
        datetime(2025, 3, 6),
        datetime(2025, 3, 12),
        EXPORT_TIME,
    ),
    output_dir: str | None = None,
) -> DataFrame:
    """Return the training frame's fingerprint and profile as of each time in `pins`, and write each as JSON."""
    features_df, labels_df = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    # Only the completeness flag is needed, so drop the feature vector before the shuffle.
    history_df = (
        READINGS.rows(features_df).withColumn("complete", is_complete()).drop("vector")
    )
    joined_df = READINGS.retrieve(
        training_sets.label_spine(labels_df, max(pins)), "event_timestamp", history_df
    )
    versions = training_sets.dataset_versions(
        joined_df.filter("match.complete"), [_is_at_or_before(as_of) for as_of in pins]
    )

    output_path = resolve_output_dir(spark, output_dir)
    for as_of, version in zip(pins, versions):
        files.write_json(
            spark,
            f"{output_path}/{as_of:%Y%m%dT%H%M%S}.json",
            {"as_of": as_of, **version.as_json()},
        )
    return create_local_df(
        spark,
        ({"as_of": as_of, **asdict(version)} for as_of, version in zip(pins, versions)),
        """as_of timestamp_ntz, fingerprint string, n_rows bigint, n_entities bigint, min_event_timestamp timestamp_ntz,
        max_event_timestamp timestamp_ntz, max_entity_id string, positive_fraction double""",
    )


def dataset_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    pins: Sequence[datetime] = (datetime(2025, 3, 2), EXPORT_TIME),
    output_dir: str | None = None,
) -> DataFrame:
    """Report all validation failures as of each time in `pins`, with and without labels lacking complete features."""
    features_df, labels_df = map(open_tables(spark, data_dir).read, CURATED_TABLES)
    examples_df = training_sets.with_features(
        training_sets.label_spine(labels_df, max(pins)), features_df
    )
    variants = [
        {"as_of": as_of, "complete_only": complete_only}
        for as_of in pins
        for complete_only in (False, True)
    ]
    filters = [
        _is_at_or_before(variant["as_of"])
        & (is_complete() | (not variant["complete_only"]))
        for variant in variants
    ]
    reports = training_sets.gate_reports(
        examples_df.select("*", *feature_columns()), filters
    )

    output_path = resolve_output_dir(spark, output_dir)
    rows = []
    for report_no, (variant, report) in enumerate(zip(variants, reports), start=1):
        payload = {**variant, **report.as_json()}
        files.write_json(spark, f"{output_path}/report-{report_no}.json", payload)
        flags = {
            name: name in report.problems
            for name in ("too_few_rows", "bad_target", "imbalanced")
        }
        rows.append(
            {**payload, **flags, "incomplete_features": len(report.missing_values)}
        )
    return create_local_df(
        spark,
        rows,
        """as_of timestamp_ntz, complete_only boolean, n_rows bigint, positive_fraction double, too_few_rows boolean,
        incomplete_features int, bad_target boolean, imbalanced boolean, valid boolean""",
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the train, validation and test sets of the training frame, and return each row's split assignment."""
    split = training.split_frame(
        training_frame(spark, data_dir, settings=settings), settings
    )
    saved_split = training.write_split(split, resolve_output_dir(spark, output_dir))
    return saved_split.rows.select("label_event_id", "entity_id", "target", "split")


def _is_at_or_before(as_of: datetime) -> Column:
    return F.col("event_timestamp") <= time_literal(as_of)
