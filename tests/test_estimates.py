"""Approximate queries stay within their error bounds on tables large enough for the sketches to discard values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import datetime

import duckdb
import pytest

from eventweir.queries import estimates
from eventweir.queries.common_sql import LANDED, FEATURE_NAMES_SQL
from tests.builders import make_label_row, make_feature_row, values, write_export
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.1")


def query_sorted_values(sql: str, data_dir: str) -> dict[tuple, list]:
    """Return the sorted values of a query's `x` column, grouped by its other columns."""
    _, rows = run_sql(
        f"SELECT * EXCLUDE (x), list(x ORDER BY x) FROM ({sql}) GROUP BY ALL", data_dir
    )
    return {row[:-1]: row[-1] for row in rows}


def assert_quantiles(
    quantiles: list, probabilities: list[float], sorted_values: list, rank_error: float
) -> None:
    assert quantiles == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert (
            bisect_left(sorted_values, estimate)
            <= (probability + rank_error) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (probability - rank_error) * len(sorted_values) - 1
        )
        assert bisect_left(sorted_values, estimate) < bisect_right(
            sorted_values, estimate
        )


def test_daily_profile(spark, folder):
    exact_sql = f"""SELECT dataset, coalesce(day::VARCHAR, 'all'),
            count(*), count(DISTINCT entity_id), count(DISTINCT event_id)
        FROM (SELECT *, ingested_at::DATE AS day FROM {LANDED}) GROUP BY dataset, ROLLUP (day)"""
    actual = sorted(estimates.approx_daily_profile(spark, folder).collect())
    for row, expected in zip(
        actual, sorted(run_sql(exact_sql, folder)[1]), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, folder, tmp_path):
    source = f"'{folder}/landing_labels.parquet'"
    duplicated_sql = (
        f"FROM (FROM {source} UNION ALL FROM {source}) ORDER BY md5(event_id)"
    )
    duckdb.sql(duplicated_sql).write_parquet(
        f"{write_export(tmp_path)}/landing_labels.parquet"
    )
    exports = folder, str(tmp_path)
    profiles = (
        estimates.approx_daily_profile(spark, export).filter("dataset = 'labels'")
        for export in exports
    )
    original, duplicated = (
        values(profile, "period", "entities", "event_ids") for profile in profiles
    )
    assert original == duplicated


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark, tmp_path):
    export = write_export(
        tmp_path, landing_labels=[make_label_row("", None), make_label_row(None, None)]
    )
    assert (
        values(
            estimates.approx_daily_profile(spark, export),
            "n_rows",
            "entities",
            "event_ids",
        )
        == [(2, 0, 1)] * 2
    )
    assert estimates.approx_materialize_boundaries(spark, export).isEmpty()


def test_latency_quantiles(spark, folder):
    exact = query_sorted_values(
        "SELECT model_name, model_version, source, latency_ms AS x FROM served_predictions",
        folder,
    )
    actual = {
        row[:3]: row
        for row in estimates.approx_latency_quantiles(spark, folder).collect()
    }
    assert actual.keys() == exact.keys()
    for group, row in actual.items():
        assert (row.predictions, row.max_ms) == (len(exact[group]), exact[group][-1])
        assert_quantiles([row.p50_ms, row.p95_ms], [0.5, 0.95], exact[group], 0.005)


def test_materialize_boundaries(spark, folder):
    (timestamps,) = query_sorted_values(
        "SELECT 0, event_timestamp AS x FROM curated_features", folder
    ).values()
    rows = sorted(estimates.approx_materialize_boundaries(spark, folder).collect())
    assert [(row.boundary_no, row.source_rows) for row in rows] == [
        (i, len(timestamps)) for i in range(1, 32)
    ]
    assert_quantiles(
        [row.boundary for row in rows],
        [i / 32 for i in range(1, 32)],
        timestamps,
        0.002,
    )


def test_boundaries_preserve_microseconds_of_far_future_timestamps(spark, tmp_path):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    export = write_export(
        tmp_path,
        curated_features=[make_feature_row("f", event_timestamp=max_timestamp)],
    )
    assert (
        values(estimates.approx_materialize_boundaries(spark, export), "boundary")
        == [max_timestamp] * 31
    )


def test_label_delay(spark, folder):
    exact = query_sorted_values(
        """SELECT f.landed::DATE, (epoch_us(l.landed) - epoch_us(f.landed)) / 1e6 AS x
        FROM (SELECT entity_id, min(ingested_at) AS landed FROM landing_features GROUP BY ALL) f
        JOIN (SELECT entity_id, min(ingested_at) AS landed FROM landing_labels GROUP BY ALL) l USING (entity_id)""",
        folder,
    )
    actual = {
        row[:1]: row for row in estimates.approx_label_delay(spark, folder).collect()
    }
    assert actual.keys() == exact.keys()
    for day, row in actual.items():
        assert (row.entities, row.max_seconds) == (len(exact[day]), exact[day][-1])
        assert_quantiles(
            [row.p50_seconds, row.p95_seconds, row.p99_seconds],
            [0.5, 0.95, 0.99],
            exact[day],
            0.005,
        )


def test_feature_quantiles(spark, folder):
    exact = query_sorted_values(
        f"""SELECT ingested_at::DATE, name, features[name] AS x
        FROM landing_features, unnest({FEATURE_NAMES_SQL}) declared(name) WHERE isfinite(x)""",
        folder,
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_feature_quantiles(spark, folder).collect()
    }
    assert actual.keys() == exact.keys()
    for group, row in actual.items():
        assert (row.n_values, row.out_of_range) == (
            len(exact[group]),
            sum(abs(x) > 50 for x in exact[group]),
        )
        assert_quantiles(
            [row.p01, row.p50, row.p99], [0.01, 0.5, 0.99], exact[group], 0.005
        )


def test_feature_quantiles_omit_features_without_finite_values(spark, tmp_path):
    export = write_export(
        tmp_path,
        landing_features=[
            make_feature_row("f", features={"m_bb": 60.0, "m_jj": float("nan")})
        ],
    )
    assert values(
        estimates.approx_feature_quantiles(spark, export), "feature", "out_of_range"
    ) == [("m_bb", 1)]
