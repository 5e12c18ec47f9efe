from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.llm import queries
from eventweir.llm.documents import read_table
from eventweir.llm.quality_classifier import QualityClassifier, Site
from eventweir.llm.site_priors import Hierarchy, Tally, fit_hierarchy
from eventweir.llm.text_model import FEATURE_COUNT, TextModel
from eventweir.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    sort_rows,
)


def make_labels_df(spark, rows):
    return create_local_df(
        spark,
        ({"doc_id": doc_id, "good": label} for doc_id, label in rows),
        "doc_id long, good int",
    )


def make_parity_site():
    return Site(F.col("doc_id") % 2, F.lit(None))


def fit_synthetic_hierarchy(spark, rates, documents_per_path=40):
    positive_counts = np.random.default_rng(1).binomial(documents_per_path, rates)
    rows = [
        {"good": float(path_count), "in_host": float(host_counts.sum())}
        for host_counts in positive_counts
        for path_count in host_counts
    ]
    path_tally = Tally(F.lit(documents_per_path), F.col("good"))
    host_tally = Tally(F.lit(documents_per_path * rates.shape[1]), F.col("in_host"))
    return fit_hierarchy(
        create_local_df(spark, rows, "good double, in_host double"),
        path_tally,
        host_tally,
    )


def test_recovers_prior_strengths_from_simulated_sites(spark):
    rng = np.random.default_rng(0)
    host_rates = rng.beta(0.7 * 8, 0.3 * 8, (600, 1))
    hierarchy = fit_synthetic_hierarchy(
        spark, rng.beta(host_rates * 30, (1 - host_rates) * 30, (600, 6))
    )
    assert hierarchy.mean == pytest.approx(0.7, abs=0.02)
    assert (hierarchy.host_strength, hierarchy.path_strength) == pytest.approx(
        (8, 30), rel=0.2
    )


def test_pools_sites_with_identical_rates(spark):
    hierarchy = fit_synthetic_hierarchy(spark, np.full((300, 4), 0.7))
    assert min(hierarchy.host_strength, hierarchy.path_strength) > 300


def test_shrinkage_is_stronger_for_sites_with_fewer_documents(spark):
    hierarchy = Hierarchy(0.8, host_strength=10, path_strength=10)
    empty_tally = Tally(F.lit(0), F.lit(0))
    bad_path_posteriors = [
        hierarchy.path_posterior(Tally(F.lit(count), F.lit(0)), empty_tally)
        for count in (0, 5, 995)
    ]
    bad_host_posterior = hierarchy.path_posterior(
        empty_tally, Tally(F.lit(70), F.lit(0))
    )
    assert list(
        spark.range(1).select(*bad_path_posteriors, bad_host_posterior).first()
    ) == pytest.approx([0.8, 0.4, 0.004, 0.1])


def test_site_prior_determines_prediction_only_for_ambiguous_text(splitting_spark):
    weights = np.zeros((1, FEATURE_COUNT))
    byte_feature_offset = FEATURE_COUNT - 258
    weights[0, [byte_feature_offset + ord("+"), byte_feature_offset + ord("-")]] = 9, -9
    classifier = QualityClassifier(
        ("good",), TextModel(weights, np.zeros(1), np.full(1, 0.5))
    )
    pages = (
        [("a", "x", "+")] * 30
        + [("a", "y", "-")] * 30
        + [("b", "x", "-")] * 30
        + [("b", "y", "-")] * 30
    )
    pages += [("c", "x", "+")] * 30 + [("c", "y", "+")] * 30
    expected_by_page = {
        ("a", "x", "?"): True,
        ("a", "y", "?"): False,
        ("b", "new", "?"): False,
        ("c", "new", "?"): True,
    }
    expected_by_page |= {("b", "x", "++"): True, ("c", "x", "--"): False}
    rows = [
        {
            "doc_id": doc_id,
            "url": f"https://www.{host}.example/{path}/{doc_id}",
            "text": text,
        }
        for doc_id, (host, path, text) in enumerate([*expected_by_page, *pages])
    ]
    docs_df = create_local_df(
        splitting_spark, rows, "doc_id long, url string, text string"
    )
    predictions = sorted(
        classifier.classify(docs_df, Site.of_url(F.col("url"))).collect()
    )
    assert [row.kept for row in predictions[: len(expected_by_page)]] == list(
        expected_by_page.values()
    )
    assert (predictions[0].host, predictions[0].path, predictions[0].good_text) == (
        "a.example",
        "x",
        0.5,
    )


def test_classifies_all_edge_case_documents_and_preserves_accepted_rows(spark):
    # Simulate low-quality text by appending symbols to the words.
    synthetic_rows = [
        (seed, generate_text(seed, 80).replace(" ", "$$ " if seed % 3 == 0 else " "))
        for seed in range(100, 160)
    ]
    edge_case_labels = [(None, 1), (9, None), (4, 0), (4, 1), (1, 1), (999, 0)]
    labels_df = make_labels_df(
        spark,
        [*((seed, int(seed % 3 > 0)) for seed in range(100, 145)), *edge_case_labels],
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *synthetic_rows,
        synthetic_rows[2],
        (None, synthetic_rows[2][1]),
        (100, synthetic_rows[2][1]),
    ]
    docs_df = make_documents_df(spark, rows)
    classifier = QualityClassifier.fit(docs_df, labels_df, ["good"])
    predictions = classifier.classify(docs_df, make_parity_site()).collect()
    accepted_df = classifier.keep_accepted(docs_df, make_parity_site())
    assert len(predictions) == len(rows) and all(
        0 <= row.good <= 1 for row in predictions
    )
    assert accepted_df.schema.simpleString() == docs_df.schema.simpleString()
    accepted_rows = [(row.doc_id, row.text) for row in accepted_df.collect()]
    assert sort_rows(row[:1] for row in accepted_rows) == sort_rows(
        row[:1] for row in predictions if row.kept
    )
    assert not any("$$" in (text or "") for _, text in accepted_rows)
    assert all(row in accepted_rows for row in synthetic_rows if "$$" not in row[1])


def test_accepts_all_rows_without_labels_and_handles_empty_input(spark):
    for rows in (EDGE_CASE_DOCUMENTS[:7], []):
        docs_df = make_documents_df(spark, rows)
        classifier = QualityClassifier.fit(docs_df, make_labels_df(spark, []), ["good"])
        assert classifier.keep_accepted(docs_df, make_parity_site()).count() == len(
            rows
        )


def test_fit_respects_max_training_rows(spark):
    docs_df = make_documents_df(spark, [(n, "a") for n in range(50)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(90)])
    classifier = QualityClassifier.fit(
        docs_df, labels_df, ["good"], max_training_rows=8
    )
    assert classifier.model.base_rates == pytest.approx([(8 + 1) / (8 + 2)])


def test_raising_max_word_features_learns_more_words_than_default(spark):
    # Synthetic vocabulary: odd-indexed words indicate the positive class, even-indexed words the negative class.
    vocabulary = [np.random.default_rng(seed).bytes(6).hex() for seed in range(1200)]
    docs_df = make_documents_df(
        spark, [(n, " ".join(vocabulary[n % 600 :: 600])) for n in range(600)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(600)])
    default_feature_count, expanded_feature_count = (
        np.count_nonzero(
            QualityClassifier.fit(
                docs_df, labels_df, ["good"], **fit_kwargs
            ).model.weights[0, : 2**17]
        )
        for fit_kwargs in ({}, {"max_word_features": 4096})
    )
    assert 0 < default_feature_count <= 1024 < expanded_feature_count <= 4096


def test_predictions_agree_with_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    classifier = queries.fit_quality_classifier(
        docs_df, labels_df.filter("doc_id % 3 > 0")
    )
    predictions_df = classifier.classify(docs_df, queries.document_site())
    held_out_df = predictions_df.selectExpr("doc_id", "int(kept) AS kept").join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    acceptance_rates = {
        row[:2]: row[2]
        for row in held_out_df.groupBy("quality", "toxic").avg("kept").collect()
    }
    assert (
        acceptance_rates[1, 0] > 0.99
        and acceptance_rates[0, 0] < 0.05
        and acceptance_rates[1, 1] < 0.15
    )
