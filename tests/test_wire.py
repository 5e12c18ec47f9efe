"""Tests for strict payload validation. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from eventweir.functions.features import FEATURE_NAMES
from eventweir.operators.wire import (
    EMPTY,
    INVALID_JSON,
    SCHEMA_FAILED,
    VALID,
    validate_messages,
    filter_valid_events,
)
from eventweir.session import create_local_df
from eventweir.tables import TOPIC_MESSAGES
from tests.builders import make_feature_event, features, make_label_event, make_message

VALID_PAYLOAD = json.dumps(make_feature_event()).encode()


def without(event: dict, field_name: str) -> dict:
    return {key: value for key, value in event.items() if key != field_name}


VALIDATION_CASES = {
    "sound reading": (make_feature_event(), VALID, 0),
    "sound label": (make_label_event(), VALID, 0),
    "white space around": (b" \n" + VALID_PAYLOAD + b"\t\r\n", VALID, 0),
    "escaped member name": (
        VALID_PAYLOAD.replace(b"trace_id", b"trace\\u005fid"),
        VALID,
        0,
    ),
    "empty texts": (make_feature_event("", "", trace_id=""), VALID, 0),
    "numbers in quotes": (
        make_feature_event(features=features(m_bb="-1.5e3", m_jj=".5", m_lv="+2.")),
        VALID,
        0,
    ),
    "no payload": (None, EMPTY, None),
    "no bytes": (b"", INVALID_JSON, None),
    "only white space": (b"  ", INVALID_JSON, None),
    "cut short": (VALID_PAYLOAD[:-1], INVALID_JSON, None),
    "text after the value": (VALID_PAYLOAD + b" }", INVALID_JSON, None),
    "two values": (VALID_PAYLOAD + b"," + VALID_PAYLOAD, INVALID_JSON, None),
    "forged seal": (VALID_PAYLOAD + b',{"_seal":1}]}', INVALID_JSON, None),
    "single quotes": (VALID_PAYLOAD.replace(b'"', b"'"), INVALID_JSON, None),
    "trailing comma": (VALID_PAYLOAD[:-1] + b",}", INVALID_JSON, None),
    "leading zero": (VALID_PAYLOAD.replace(b"0.5", b"00.5", 1), INVALID_JSON, None),
    "bad escape in an unknown member": (
        VALID_PAYLOAD[:-1] + b', "x": "\\q"}',
        INVALID_JSON,
        None,
    ),
    "raw tab in a text": (VALID_PAYLOAD.replace(b'"t"', b'"\t"'), INVALID_JSON, None),
    "not UTF-8": (VALID_PAYLOAD.replace(b'"t"', b'"\xe9"'), INVALID_JSON, None),
    "byte order mark": (b"\xef\xbb\xbf" + VALID_PAYLOAD, INVALID_JSON, None),
    "null": (b"null", SCHEMA_FAILED, 1),
    "number": (b"17", SCHEMA_FAILED, 1),
    "empty string": (b'""', SCHEMA_FAILED, 1),
    "array": (b"[" + VALID_PAYLOAD + b"]", SCHEMA_FAILED, 1),
    "empty object": (b"{}", SCHEMA_FAILED, 5),
    "missing member": (without(make_feature_event(), "trace_id"), SCHEMA_FAILED, 1),
    "unknown members": (
        make_feature_event(retry=None, _seal=1, error="x"),
        SCHEMA_FAILED,
        3,
    ),
    "member of the other topic": (make_feature_event(target=1), SCHEMA_FAILED, 1),
    "name in another case": (
        without(make_feature_event(Event_ID="f"), "event_id"),
        SCHEMA_FAILED,
        2,
    ),
    "number for a text": (make_feature_event(5), SCHEMA_FAILED, 1),
    "null for an optional text": (make_feature_event(source=None), SCHEMA_FAILED, 1),
    "features in a string": (
        make_feature_event(features=json.dumps(features())),
        SCHEMA_FAILED,
        1,
    ),
    "features as empty array": (make_feature_event(features=[]), SCHEMA_FAILED, 1),
    "extra feature": (make_feature_event(features=features(extra=1)), SCHEMA_FAILED, 1),
    "renamed feature": (
        make_feature_event(features=without(features(M_BB=1), "m_bb")),
        SCHEMA_FAILED,
        1,
    ),
    "values hide wrong names": (
        make_feature_event(features={"a": None, "b": [], "m_bb": 1}),
        SCHEMA_FAILED,
        2,
    ),
    "words for numbers": (
        make_feature_event(features=features(m_bb="NaN", m_jj="Infinity")),
        SCHEMA_FAILED,
        2,
    ),
    "lax numbers": (
        make_feature_event(
            features=features(m_bb="1d", m_jj="0x1p1", m_lv="", m_jlv="1\n")
        ),
        SCHEMA_FAILED,
        4,
    ),
    "target as decimal": (make_label_event(target=1.0), VALID, 0),
    "target as text": (make_label_event(target="-0"), VALID, 0),
    "target 2": (make_label_event(target=2), SCHEMA_FAILED, 1),
    "target 0.5": (make_label_event(target=0.5), SCHEMA_FAILED, 1),
    "no such day": (
        make_label_event(label_timestamp="2025-02-29T00:00:00"),
        SCHEMA_FAILED,
        1,
    ),
    "no such hour": (
        make_label_event(label_timestamp="2025-03-01T24:00:00"),
        SCHEMA_FAILED,
        1,
    ),
    "no such offset": (
        make_label_event(label_timestamp="2025-03-01T00:00:00+00:60"),
        SCHEMA_FAILED,
        1,
    ),
    "time as a word": (make_label_event(label_timestamp="now"), SCHEMA_FAILED, 1),
}


def check(spark, events) -> list:
    messages_df = create_local_df(
        spark,
        (make_message(offset, event) for offset, event in enumerate(events)),
        TOPIC_MESSAGES.ddl,
    )
    return validate_messages(messages_df).orderBy("kafka_offset").collect()


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    return dict(
        zip(
            VALIDATION_CASES,
            check(spark, [event for event, _, _ in VALIDATION_CASES.values()]),
        )
    )


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_status_and_error_count(verdicts, case):
    row = verdicts[case]
    assert (row.status, row.error_count) == VALIDATION_CASES[case][1:]
    assert (
        (row.event_id is not None)
        == (row.schema_version is not None)
        == (row.status == VALID)
    )


def test_defaults_apply_only_to_fields_in_topic_schema(verdicts):
    assert (
        verdicts["sound reading"].source,
        verdicts["sound reading"].schema_version,
    ) == ("source_simulator", "1.0.0")
    assert (verdicts["sound label"].source, verdicts["sound label"].vector) == (
        None,
        None,
    )


def test_timestamps_are_converted_to_utc(spark):
    expected = {
        "2024-02-29T12:00:00": datetime(2024, 2, 29, 12),
        "2025-03-09T02:30:00.1234567Z": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-01T00:00:00+05:30": datetime(2025, 2, 28, 18, 30),
        "2025-03-01T00:00:00.5-00:30": datetime(2025, 3, 1, 0, 30, 0, 500000),
        "1582-10-10T00:00:00-23:59": datetime(1582, 10, 10, 23, 59),
    }
    rows = check(
        spark, [make_label_event(label_timestamp=timestamp) for timestamp in expected]
    )
    assert [row.label_timestamp for row in rows] == list(expected.values())


def test_feature_values_are_exact_and_in_declared_order(spark):
    expected = {
        name: math.pi * 10.0 ** (index * 9 - 120)
        for index, name in enumerate(FEATURE_NAMES)
    }
    reordered = dict(reversed(expected.items()))
    quoted = {**reordered, "m_bb": str(expected["m_bb"])}
    rows = check(
        spark,
        [
            make_feature_event(features=feature_map)
            for feature_map in (expected, reordered, quoted)
        ],
    )
    assert [row.vector for row in rows] == [list(expected.values())] * 3
