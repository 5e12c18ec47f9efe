"""Tests for training, evaluating and registering decision tree models."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from eventweir.functions.features import FEATURE_NAMES
from eventweir.models.tracking import code_revision
from eventweir.queries import datasets, datasets_sql, learning
from tests import builders as build
from tests.builders import values
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def scored_sample(spark, sample) -> list:
    return learning.tree_fit_and_score(spark, sample).collect()


def make_synthetic_df(spark, num_rows: int, cardinality: int):
    feature_exprs = (
        f"float(pmod(xxhash64(id, '{name}'), {cardinality}) / {cardinality}) AS {name}"
        for name in FEATURE_NAMES
    )
    df = spark.range(num_rows).selectExpr("id", *feature_exprs)
    return df.selectExpr(
        "*", "tinyint(m_bb + m_jj * m_lv + jet1_pt / 3 > 0.9) AS target"
    )


def test_code_revision_is_unknown_without_git(monkeypatch):
    monkeypatch.setenv("PATH", "")
    assert code_revision() == "unknown"


def test_stratified_split_preserves_all_rows_and_class_proportions(
    spark, sample, scored_sample
):
    splits_df = datasets.stratified_split(spark, sample)
    _, expected_rows = run_sql(
        f"SELECT label_event_id, entity_id, target FROM ({datasets_sql.TRAINING_ROWS})",
        sample,
    )
    assert values(splits_df, "label_event_id", "entity_id", "target") == sorted(
        expected_rows
    )
    split_sizes = Counter(values(splits_df, "target", "split"))
    class_sizes = Counter(target for _, _, target in expected_rows)
    for target, count in class_sizes.items():
        assert (
            split_sizes[target, "validation"]
            == split_sizes[target, "test"]
            == pytest.approx(0.15 * count, abs=0.5)
        )
    assert values(splits_df, "label_event_id", "split") == sorted(
        (row.label_event_id, row.split) for row in scored_sample
    )


def test_leaf_probability_equals_training_positive_rate(scored_sample):
    train_targets = defaultdict(list)
    for row in scored_sample:
        if row.split == "train":
            train_targets[row.leaf_id].append(row.target)
    assert min(map(len, train_targets.values())) >= 200
    positive_rates = {leaf: np.mean(targets) for leaf, targets in train_targets.items()}
    assert all(row.probability == positive_rates[row.leaf_id] for row in scored_sample)
    assert all(row.prediction == (row.probability >= 0.5) for row in scored_sample)


def test_reported_metrics_match_scored_rows(spark, sample, scored_sample):
    for metrics in learning.training_job(spark, sample).collect():
        holdout_rows = [row for row in scored_sample if row.split == metrics.split]
        confusion_matrix = Counter((row.target, row.prediction) for row in holdout_rows)
        positive_scores, negative_scores = (
            np.array([row.probability for row in holdout_rows if row.target == t])
            for t in (1, 0)
        )
        true_class_probs = np.clip(
            np.concatenate([positive_scores, 1 - negative_scores]),
            2.0**-52,
            1 - 2.0**-52,
        )
        assert confusion_matrix == {
            (0, 0): metrics.tn,
            (0, 1): metrics.fp,
            (1, 0): metrics.fn,
            (1, 1): metrics.tp,
        }
        assert metrics.roc_auc == pytest.approx(
            np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
        )
        assert metrics.log_loss == pytest.approx(-np.log(true_class_probs).mean())
        assert metrics.roc_auc >= 0.70 and metrics.frame_rows == len(scored_sample)


def test_staged_training_matches_single_job(spark, sample, scored_sample):
    staged_result = learning.staged_training_job(spark, sample).first()
    split_sizes = Counter(row.split for row in scored_sample)
    is_correct = [
        row.prediction == row.target for row in scored_sample if row.split == "test"
    ]
    assert (
        staged_result.status,
        staged_result.train_rows,
        staged_result.test_rows,
    ) == ("registered", split_sizes["train"], split_sizes["test"])
    assert staged_result.test_accuracy == pytest.approx(np.mean(is_correct))


def test_angular_features_have_low_importance(spark, sample):
    ranking = (
        learning.learned_feature_importances(spark, sample)
        .orderBy("importance_rank")
        .collect()
    )
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert (len(ranking), sum(row.top_15 for row in ranking)) == (28, 15)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert (
        sum(row.importance for row in ranking if row.feature.endswith(("_eta", "_phi")))
        < 0.1
    )


def test_selects_smallest_depth_with_best_validation_auc(spark, sample):
    rows = learning.tree_depth_comparison(spark, sample).collect()
    assert [row for row in rows if row.chosen] == [
        min(rows, key=lambda row: (-row.validation_roc_auc, row.max_depth))
    ]
    assert all(
        row.tree_depth <= row.max_depth and row.n_leaves <= 2**row.tree_depth
        for row in rows
    )
    assert all(row.test_roc_auc > 0.70 for row in rows)


def test_pinned_training_is_reproducible_after_tables_grow(spark, sample):
    first, second = learning.pinned_retraining(spark, sample).drop("attempt").collect()
    assert first == second and first.test_roc_auc >= 0.70
