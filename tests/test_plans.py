"""Query plan tests for filter pushdown, column pruning and shuffle counts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from eventweir.operators.keyed import anti_join
from eventweir.queries import curation, estimates, messages, retrieval, runs, serving
from tests.builders import values


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_anti_join_prefilters_history_at_scan(splitting_spark, tmp_path, plan_of):
    splitting_spark.range(300_000).write.parquet(str(tmp_path / "history"))
    history_df = splitting_spark.read.parquet(str(tmp_path / "history"))
    new_df = anti_join(splitting_spark.range(290_000, 390_000), history_df, ["id"])
    plan_nodes = re.findall(
        r"(\w+)[\w ]* \(\d+\)", plan_of(new_df).partition("\n\n")[0]
    )
    assert (
        "SortMergeJoin" in plan_nodes
        and "BroadcastHashJoin Filter Scan" in " ".join(plan_nodes)
    )
    assert new_df.count() == 90_000


@pytest.mark.parametrize(
    "query",
    [
        messages.consumer_lag,
        messages.uniqueness_audit,
        curation.unmatched_entities,
        runs.run_lineage,
        retrieval.feature_ttl_coverage,
        retrieval.point_in_time_leak_check,
        serving.latency_histogram,
        serving.served_log_loss,
        serving.trace_link,
        estimates.approx_daily_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_unused_wide_columns_are_pruned(splitting_spark, sample, plan_of, query):
    plan = plan_of(query(splitting_spark, sample))
    assert not re.search(r"ReadSchema: .*(features:map|payload)", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_point_in_time_join_shuffles_once_and_unpacks_each_map_once(
    spark, sample, plan_of
):
    plan = plan_of(retrieval.point_in_time_join(spark, sample))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert (plan.count("map_keys"), plan.count("Join")) == (1, 0)
