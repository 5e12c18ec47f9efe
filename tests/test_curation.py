"""Tests for the curation job: outputs, quality gate, and interrupted, repeated or concurrent runs."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from eventweir.queries.curation import silver_rebuild
from eventweir.queries.drills import overlapping_curation_runs
from eventweir.queries.quality import quarantine_labels
from eventweir.queries.runs import lake_object_keys
from eventweir.tables import (
    RUN_RECORDS,
)
from tests.builders import (
    features,
    at_hour,
    make_label_row,
    make_feature_row,
    values,
    write_export,
)


def raise_test_error(*_) -> None:
    raise RuntimeError("made up for the test")


def test_concurrent_runs_write_each_key_exactly_once(spark, tmp_path):
    landing_events = [
        (f"e{i}", f"entity{i % 5}", at_hour(1 + i % 3)) for i in range(12)
    ]
    export = write_export(
        tmp_path,
        landing_features=[
            make_feature_row(event_id, entity_id, ingested_at=ingested_at)
            for event_id, entity_id, ingested_at in landing_events
        ],
        landing_labels=[
            *(
                make_label_row(event_id, entity_id, ingested_at=ingested_at)
                for event_id, entity_id, ingested_at in landing_events
            ),
            *[make_label_row("fails the gate", target=7, ingested_at=at_hour(4))] * 3,
        ],
    )
    audit_df = overlapping_curation_runs(
        spark, export, bounds=[at_hour(1), at_hour(3), at_hour(4), at_hour(2)]
    )
    assert set(values(audit_df, "added_rows - recorded_rows", "gated_runs")) == {(0, 1)}
    assert values(
        audit_df,
        "table_name",
        "total_rows",
        "duplicate_rows",
        "committed_runs",
        "labels_watermark",
    ) == [
        ("curated_features", 12, 0, 3, at_hour(3)),
        ("curated_labels", 12, 0, 3, at_hour(3)),
        ("training_records", 5, 0, 3, at_hour(3)),
    ]


def test_silver_partition_rebuild_preserves_other_partitions_and_writes_sorted_files(
    spark, tmp_path
):
    rows = [
        make_label_row(f"l{i * 7 % 20:02d}", ingested_at=at_hour(24 + i % 2))
        for i in range(20)
    ]
    export = write_export(tmp_path / "export", landing_labels=rows)
    silver_dir = tmp_path / "lake/silver/labels"
    silver_rebuild(spark, export, output_dir=tmp_path / "lake")
    files_before = set(silver_dir.glob("**/part-*"))
    assert (
        silver_rebuild(
            spark, export, output_dir=tmp_path / "lake", days=[date(2025, 3, 13)]
        ).count()
        == 20
    )
    files_after = set(silver_dir.glob("**/part-*"))
    assert {path.parts[-3] for path in files_before & files_after} == {"dt=2025-03-12"}
    for path in files_after:
        event_ids = pq.ParquetFile(path).read()["event_id"].to_pylist()
        assert event_ids == sorted(event_ids)


@pytest.mark.parametrize(
    "days", [None, [date(2025, 3, 12)]], ids=["all days", "one day"]
)
def test_silver_rebuild_clears_partition_without_valid_rows(spark, tmp_path, days):
    export = write_export(tmp_path / "export", landing_labels=[make_label_row("l")])
    assert silver_rebuild(spark, export, output_dir=tmp_path / "lake").count() == 1
    assert (
        silver_rebuild(
            spark, export, output_dir=tmp_path / "lake", days=days, now=at_hour(-100)
        ).count()
        == 0
    )
