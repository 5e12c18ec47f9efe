"""Tests for the output files that queries write and the errors they raise."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventweir import feature_view
from eventweir.functions.features import FEATURE_NAMES
from eventweir.queries import curation, datasets, learning, messages, quality, retrieval
from eventweir.tables import LANDING_FEATURES
from tests.builders import (
    features,
    at_hour,
    make_label_row,
    make_feature_row,
    values,
    version,
    write_export,
)

FEATURE_ROWS = [
    make_feature_row("f1", "a", features=features(extra=1.0)),
    make_feature_row("f2", "b", features=features(m_bb=None), kafka_offset=1),
]


@pytest.fixture(scope="module")
def export(tmp_path_factory, spark) -> str:
    labels = [make_label_row(f"l{i}", target=i % 2) for i in range(40)]
    return write_export(
        tmp_path_factory.mktemp("export"),
        landing_features=[*FEATURE_ROWS, FEATURE_ROWS[1]],
        curated_features=FEATURE_ROWS,
        curated_labels=[
            *labels,
            make_label_row("incomplete", "b"),
            make_label_row("unmatched", "c"),
        ],
        model_versions=[version(1, "champion"), version(2, "candidate")],
    )


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


def read_json_documents(directory: Path) -> list[dict]:
    return [
        json.loads(path.read_text()) for path in sorted(directory.glob("**/*.json"))
    ]


def test_quarantine_output_preserves_all_input_rows(spark, export, output):
    quality.quarantine_features(spark, export, output_dir=output)
    output_df = spark.read.parquet(str(output))
    landing_df = spark.read.parquet(f"{export}/landing_features.parquet")
    assert values(output_df, "event_id", "verdict") == [
        ("f1", "valid"),
        ("f2", "quarantined"),
        ("f2", "quarantined"),
    ]
    assert (
        output_df.select(landing_df.columns).orderBy("event_id").collect()
        == landing_df.orderBy("event_id").collect()
    )


def test_landing_deduplication_preserves_all_columns(spark, export, output):
    messages.landing_keep_first(spark, export, output_dir=output)
    deduped_df = spark.read.parquet(f"{output}/landing_features.parquet").select(
        LANDING_FEATURES.schema.names
    )
    assert [row.asDict() for row in deduped_df.orderBy("event_id").collect()] == [
        {name: row[name] for name in deduped_df.columns} for row in FEATURE_ROWS
    ]


def test_validation_report_includes_datasets_without_failures(spark, export, output):
    quality.validation_report(spark, export, output_dir=output)
    (report,) = read_json_documents(output)
    assert (report["features"]["invalid_fraction"], report["labels"]["failures"]) == (
        0.666667,
        [],
    )
    assert report["features"]["failures"] == [
        {"column": "event_id", "check": "unique", "failure_count": 2},
        {"column": "m_bb", "check": "not_null", "failure_count": 2},
    ]


def test_bronze_rerun_preserves_files_from_other_runs(spark, export, output):
    curation.bronze_extract(spark, export, upper_bound=at_hour(1), output_dir=output)
    first_run_files = set(output.glob("**/part-*"))
    bronze_df = curation.bronze_extract(
        spark, export, upper_bound=at_hour(2), output_dir=output
    )
    assert first_run_files < set(output.glob("**/part-*"))
    assert list(Counter(values(bronze_df, "run_key")).values()) == [3, 3]


def test_training_frame_reports_dropped_labels(spark, export, output):
    datasets.training_frame(spark, export, output_dir=output)
    assert read_json_documents(output) == [{"rows": 40, "dropped_labels": 2}]
    assert spark.read.parquet(f"{output}/rows").columns[4:] == list(FEATURE_NAMES)


def test_dataset_versions_record_feature_view(spark, export, output):
    datasets.dataset_version(spark, export, output_dir=output)
    metadata = [
        (doc["n_rows"], doc["feature_view"], doc["feature_view_version"])
        for doc in read_json_documents(output)
    ]
    assert metadata == [(0, "readings", 1), (40, "readings", 1), (40, "readings", 1)]


def test_dataset_gate_reports_list_all_failed_checks(spark, export, output):
    datasets.dataset_gate(spark, export, pins=[at_hour(1)], output_dir=output)
    problems = [list(report["problems"]) for report in read_json_documents(output)]
    assert problems == [["too_few_rows", "incomplete_features"], ["too_few_rows"]]


def test_stratified_split_writes_splits_and_row_counts(spark, export, output):
    datasets.stratified_split(spark, export, output_dir=output)
    splits_df = spark.read.parquet(f"{output}/rows")
    assert (
        read_json_documents(output)
        == [Counter(values(splits_df, "split"))]
        == [{"train": 28, "validation": 6, "test": 6}]
    )
    assert dict(splits_df.dtypes)["m_bb"] == "float"


def test_feature_importances_are_written_in_rank_order(spark, export, output):
    importances_df = learning.learned_feature_importances(
        spark, export, output_dir=output
    )
    output_df = spark.read.csv(f"{output}/importances.csv", header=True)
    assert (
        output_df.select("feature").collect()
        == importances_df.orderBy("importance_rank").select("feature").collect()
    )


def test_leak_check_fails_when_retrieval_returns_future_features(
    spark, export, monkeypatch
):
    original_join = feature_view.as_of_join

    def leaking_join(probes, history, *, probe_time, **kwargs):
        shifted_df = probes.withColumn(
            "ahead", F.expr(f"{probe_time} + INTERVAL 2 DAYS")
        )
        return original_join(shifted_df, history, probe_time="ahead", **kwargs)

    monkeypatch.setattr(feature_view, "as_of_join", leaking_join)
    with pytest.raises(Exception, match="future readings"):
        retrieval.point_in_time_leak_check(spark, export).collect()
