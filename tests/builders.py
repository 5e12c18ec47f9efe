"""Test data builders. Rows are valid by default, and tests override only the fields they exercise."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from eventweir.feature_view import READINGS
from eventweir.functions.features import FEATURE_NAMES
from eventweir.tables import EXPORTED_TABLES, FEATURES, LABELS

Row = dict[str, Any]

START = datetime(2025, 3, 11)
NOW = datetime(2025, 3, 15)
TICK = timedelta(microseconds=1)


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def write_export(export_dir: Path, **rows_by_table: Iterable[Row]) -> str:
    """Write every exported table as Parquet. Tables with no rows provided are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in EXPORTED_TABLES:
        arrow_table = pa.Table.from_pylist(
            list(rows_by_table.pop(table.name, ())), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, export_dir / f"{table.name}.parquet")
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(export_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns into a sorted list: scalars for a single column, tuples for multiple columns."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.selectExpr(*columns).collect()
    ]
    return sorted(collected, key=repr) if None in collected else sorted(collected)


def features(**overrides: Any) -> Row:
    return {**dict.fromkeys(FEATURE_NAMES, 0.5), **overrides}


def make_feature_row(
    event_id: str | None, entity_id: str | None = "a", **overrides: Any
) -> Row:
    """Build a row for the landing or curated features table."""
    feature_fields = {
        "event_timestamp": START,
        "source": "hall",
        "features": features(),
        "trace_id": f"trace-{event_id}",
    }
    return {**_make_base_row(event_id, entity_id), **feature_fields, **overrides}


def make_label_row(
    event_id: str | None, entity_id: str | None = "a", **overrides: Any
) -> Row:
    """Build a row for the landing or curated labels table."""
    return {
        **_make_base_row(event_id, entity_id),
        "target": 1,
        "label_timestamp": at_hour(0.5),
        **overrides,
    }


def make_feature_event(
    event_id: Any = "f", entity_id: Any = "a", **overrides: Any
) -> Row:
    event = {
        "event_timestamp": "2025-03-11T00:00:00Z",
        "features": features(),
        "trace_id": "t",
    }
    return {"event_id": event_id, "entity_id": entity_id, **event, **overrides}


def make_label_event(
    event_id: Any = "l", entity_id: Any = "a", **overrides: Any
) -> Row:
    event = {"target": 1, "label_timestamp": "2025-03-11T00:30:00Z"}
    return {"event_id": event_id, "entity_id": entity_id, **event, **overrides}


def make_message(offset: int, event: Row | bytes | None, **overrides: Any) -> Row:
    """Build a Kafka message, deriving the topic from the event and the broker timestamp from the offset."""
    is_event = isinstance(event, dict)
    return {
        "topic": (
            LABELS.topic if is_event and "label_timestamp" in event else FEATURES.topic
        ),
        "kafka_partition": 0,
        "kafka_offset": offset,
        "payload": json.dumps(event).encode() if is_event else event,
        "broker_timestamp": START + timedelta(seconds=offset),
        **overrides,
    }


def make_raw_request(
    request_id: int, body: Row | str | None = None, **overrides: Any
) -> Row:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "source": "raw",
        "body": body_text,
        "received_at": START,
        **overrides,
    }


def make_entity_request(
    request_id: int, entity_id: str | None, **overrides: Any
) -> Row:
    return {
        "request_id": request_id,
        "source": "entity",
        "entity_id": entity_id,
        "received_at": START,
        **overrides,
    }


def prediction(prediction_id: str, **overrides: Any) -> Row:
    return {
        "prediction_id": prediction_id,
        "entity_id": "a",
        "source": "entity",
        "model_name": "signal_tree",
        "model_version": "1",
        "features": features(),
        "prediction": 1,
        "probability": 0.75,
        "latency_ms": 7.0,
        "trace_id": "t",
        "created_at": START,
        **overrides,
    }


def make_decision_stump(
    feature: str = "m_bb",
    threshold: float = 1.0,
    left_positives: int = 1,
    right_positives: int = 3,
) -> list[Row]:
    """Build a single-split tree with four rows per leaf and the given number of positives in each leaf."""
    split = {"feature": feature, "threshold": threshold, "left_id": 7, "right_id": 2}
    return [
        {"node_id": 2, "n_rows": 4, "n_positive": right_positives},
        {
            "node_id": 0,
            "n_rows": 8,
            "n_positive": left_positives + right_positives,
            **split,
        },
        {"node_id": 7, "n_rows": 4, "n_positive": left_positives},
    ]


def version(version_number: int, *aliases: str, **overrides: Any) -> Row:
    return {
        "model_name": "signal_tree",
        "version": str(version_number),
        "run_id": f"run-{version_number}",
        "aliases": list(aliases),
        "params": {},
        "tags": {},
        "signature": READINGS.signature,
        "nodes": make_decision_stump(),
        "created_at": START,
        **overrides,
    }


def make_promotion(
    promotion_id: int, version_number: int, hour: float, **overrides: Any
) -> Row:
    return {
        "promotion_id": promotion_id,
        "model_name": "signal_tree",
        "version": str(version_number),
        "to_alias": "champion",
        "decided_by": "someone",
        "reason": "earlier",
        "criteria": {},
        "candidate_metrics": {},
        "promoted_at": at_hour(hour),
        **overrides,
    }


def make_metric_rows(run_id: str, step: int = 0, **metrics: float) -> list[Row]:
    return [
        {
            "run_id": run_id,
            "metric_name": name,
            "metric_value": value,
            "step": step,
            "logged_at": START,
        }
        for name, value in metrics.items()
    ]


def make_training_data(num_rows: int) -> dict[str, list[Row]]:
    """Generate feature and label rows whose target is a noisy function of two features."""
    rng = random.Random(0)
    feature_rows, label_rows = [], []
    for i in range(num_rows):
        feature_values = {name: rng.gauss(0, 1) for name in FEATURE_NAMES}
        target = int(
            feature_values["m_bb"]
            + 0.5 * feature_values["lepton_pt"]
            + rng.gauss(0, 0.3)
            > 0
        )
        feature_rows.append(make_feature_row(f"f{i}", f"e{i}", features=feature_values))
        label_rows.append(
            make_label_row(f"l{i}", f"e{i}", target=target, label_timestamp=at_hour(i))
        )
    return {"curated_features": feature_rows, "curated_labels": label_rows}


def _make_base_row(event_id: str | None, entity_id: str | None) -> Row:
    return {
        "event_id": event_id,
        "entity_id": entity_id,
        "schema_version": "1.0.0",
        "kafka_partition": 0,
        "kafka_offset": 0,
        "ingested_at": at_hour(1),
        "source_run_id": "earlier",
        "loaded_at": at_hour(1),
    }
