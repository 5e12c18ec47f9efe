"""Fuzz tests comparing validation of randomly mutated synthetic payloads with a pure Python reference validator."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from datetime import datetime

from eventweir.functions.features import FEATURE_NAMES
from eventweir.operators.wire import (
    INVALID_JSON,
    SCHEMA_FAILED,
    VALID,
    validate_messages,
)
from eventweir.session import create_local_df
from eventweir.tables import FEATURES, LABELS, TOPIC_MESSAGES
from tests.builders import make_feature_event, features, make_label_event, make_message

MUTATION_FRAGMENTS = [
    b"",
    *(bytes([byte]) for byte in b'"\\{}[],:.-+eE019 \n\x00\x7f\xc3\xa9\xffZu/#'),
    b"null",
    b"\\u00e9",
]
VALID_EVENTS = [
    (
        FEATURES.topic,
        make_feature_event(source="hall", features=features(m_bb="1.5", m_jj=-2e-7)),
    ),
    (
        FEATURES.topic,
        make_feature_event(event_timestamp="2024-02-29T23:59:59.25-01:30"),
    ),
    (LABELS.topic, make_label_event(schema_version="2")),
]


def is_text(value: object) -> bool:
    return isinstance(value, str)


def is_number(value: object) -> bool:
    if is_text(value):
        return bool(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII)
        )
    return isinstance(value, int | float)


def is_timestamp(value: object) -> bool:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    try:
        return bool(
            is_text(value)
            and re.fullmatch(pattern, value, re.ASCII)
            and datetime.fromisoformat(value)
        )
    except ValueError:
        return False


def count_feature_errors(feature_map: object) -> int:
    if not isinstance(feature_map, dict):
        return 1
    return sum(not is_number(value) for value in feature_map.values()) or int(
        set(feature_map) != set(FEATURE_NAMES)
    )


def reference_validation_result(topic: str, payload: bytes) -> tuple[str, int | None]:
    try:
        event = json.loads(payload.decode())
    except ValueError:
        return INVALID_JSON, None
    if not isinstance(event, dict):
        return SCHEMA_FAILED, 1
    checks = [is_text(event.pop(name, None)) for name in ("event_id", "entity_id")]
    checks.append(is_text(event.pop("schema_version", "")))
    error_count = 0
    if topic == LABELS.topic:
        target = event.pop("target", None)
        checks += [
            is_timestamp(event.pop("label_timestamp", None)),
            is_number(target) and float(target) in (0, 1),
        ]
    else:
        checks += [
            is_timestamp(event.pop("event_timestamp", None)),
            is_text(event.pop("trace_id", None)),
        ]
        checks.append(is_text(event.pop("source", "")))
        error_count = count_feature_errors(event.pop("features", None))
    error_count += checks.count(False) + len(event)
    return SCHEMA_FAILED if error_count else VALID, error_count


def has_duplicate_keys(payload: bytes) -> bool:
    """Check for duplicate keys. JSON leaves their meaning undefined, so the payload may be rejected as invalid JSON."""
    keys = re.findall(rb'"(\w+)":', payload)
    return len(keys) > len(set(keys))


def mutated_messages(rng: random.Random) -> tuple[str, bytes]:
    topic, event = rng.choice(VALID_EVENTS)
    payload = json.dumps(event).encode()
    for _ in range(rng.choice([1, 1, 2, 3])):
        position = rng.randrange(len(payload) + 1)
        payload = (
            payload[:position]
            + rng.choice(MUTATION_FRAGMENTS)
            + payload[position + rng.choice([0, 1, 1, 3]) :]
        )
    return topic, payload


def test_mutated_payload_validation_matches_reference(spark):
    rng = random.Random(0)
    cases = [mutated_messages(rng) for _ in range(30_000)]
    rows = (
        make_message(offset, payload, topic=topic)
        for offset, (topic, payload) in enumerate(cases)
    )
    validated_df = validate_messages(
        create_local_df(spark, rows, TOPIC_MESSAGES.ddl).repartition(8)
    )
    actual = validated_df.select("topic", "payload", "status", "error_count").collect()
    mismatches = [
        row
        for row in actual
        if row[2:] != reference_validation_result(row.topic, row.payload)
    ]
    assert [
        row
        for row in mismatches
        if not (row.status == INVALID_JSON and has_duplicate_keys(row.payload))
    ] == []
    assert min(Counter(row.status for row in actual).values()) > 500


def test_pathological_payloads_do_not_fail_job(spark):
    valid_payload = json.dumps(make_feature_event()).encode()
    pathological_values = [
        b"[" * 100_000,
        b"[" * 900 + b"]" * 900,
        b"9" * 5_000,
        b"1e99999999999",
        b'"' + b"1" * 100_000 + b'x"',
    ]
    payloads = [
        *pathological_values,
        *(
            valid_payload.replace(old, value, 1)
            for value in pathological_values
            for old in (b"0.5", b'"t"')
        ),
    ]
    messages_df = create_local_df(
        spark,
        (make_message(offset, payload) for offset, payload in enumerate(payloads)),
        TOPIC_MESSAGES.ddl,
    )
    assert len(
        validate_messages(messages_df.repartition(2)).select("status").collect()
    ) == len(payloads)
