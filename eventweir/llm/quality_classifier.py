"""A Bayesian quality classifier that combines a document's text score with path and host priors.

A text model computes a likelihood ratio for each document (`text_model`). Its probabilities are aggregated over
the whole corpus to estimate a posterior rate for each path and host (`site_priors`). The leave-one-out rate,
which excludes the document's own contribution, is the prior that the likelihood ratio updates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.batches import chunked_udf
from eventweir.llm.documents import document_key, text_or_empty, join_findings
from eventweir.llm.site_priors import Tally, fit_hierarchy
from eventweir.llm.text_model import TextModel, fit_text_model
from eventweir.operators.skew import lookup_join
from eventweir.sources.files import materialize

MAX_TRAINING_ROWS = 10_000
MAX_WORD_FEATURES = 1024


@dataclass(frozen=True)
class Site:
    """Column expressions for a document's origin: its host and its path (section) within that host."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> Site:
        """Extract the lowercase host (without `www.`) and top-level directory. Both are null for a malformed URL."""
        host = F.regexp_replace(
            F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", ""
        )
        return cls(
            host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that keeps documents whose posterior is at least `min_probability` for all `criteria`."""

    criteria: tuple[str, ...]
    model: TextModel
    min_probability: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        criteria: Sequence[str],
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_word_features: int = MAX_WORD_FEATURES,
    ) -> QualityClassifier:
        """Train on at most `max_training_rows` texts. `criteria` names the columns of `labels`, where 1 means good.

        Each criterion uses only the `max_word_features` word and stem hash buckets (out of 131,072) most correlated
        with its label; other words are ignored. Training runs in a single task and needs four bytes of memory per
        row and feature, plus four bytes per pair of features.
        """
        return cls(
            tuple(criteria),
            fit_text_model(
                docs, labels, criteria, max_training_rows, max_word_features
            ),
        )

    def classify(self, docs: DataFrame, site: Site) -> DataFrame:
        """Return `doc_id`, `host`, `path`, `kept` and four probabilities per criterion for each row of `docs`.

        `<criterion>` is the posterior, `<criterion>_text` is the text-only probability, `<criterion>_host` is the
        host's posterior rate, and `<criterion>_path` is the path's posterior rate, used as the document's prior.

        Null text is scored as empty text, and a null host or path is a valid grouping key. Ids are passed through
        and may be null or duplicated; each duplicate row counts towards its site. The threshold is inclusive, so
        all documents are kept when there are no labels. Other columns are ignored.
        """
        return self._posteriors(docs, site).drop("key")

    def keep_accepted(self, docs: DataFrame, site: Site) -> DataFrame:
        """Filter `docs` to the rows that `classify` accepts, leaving all columns unchanged."""
        rejected = (
            self._posteriors(docs, site)
            .filter(~F.col("kept"))
            .select("key", "kept")
            .distinct()
        )
        joined = join_findings(docs, rejected, document_key(site.host, site.path))
        return joined.filter(F.col("kept").isNull()).select("row.*")

    def _posteriors(self, docs: DataFrame, site: Site) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.model)
        log_odds = chunked_udf(
            lambda texts: broadcast_model.value.log_odds(texts), "array<double>"
        )(text_or_empty())
        site_key = F.struct(
            site.host.cast("string").alias("host"),
            site.path.cast("string").alias("path"),
        )
        doc_key = document_key(site.host, site.path)
        text_scores = materialize(
            docs.select(doc_key, site_key.alias("site"), log_odds.alias("log_odds"))
        )
        site_stats = materialize(_site_tallies(text_scores, len(self.criteria)))
        criterion_cols = [
            self._weigh(site_stats, index) for index in range(len(self.criteria))
        ]
        is_kept = (
            F.array_min(F.array(*(cols[0] for cols in criterion_cols)))
            >= self.min_probability
        )
        return lookup_join(text_scores, site_stats, ["site"]).select(
            "key",
            "key.doc_id",
            "site.*",
            is_kept.alias("kept"),
            *(col for cols in criterion_cols for col in cols),
        )

    def _weigh(self, site_stats: DataFrame, index: int) -> list[Column]:
        criterion = self.criteria[index]
        base_rate = self.model.base_rates[index]
        log_odds = F.col("log_odds")[index]
        doc_tally = Tally(F.lit(1), _sigmoid(log_odds))
        path, host = (
            Tally(F.col(f"{level}_count"), F.col(f"{level}_good")[index])
            for level in ("path", "host")
        )
        hierarchy = fit_hierarchy(site_stats, path, host)
        prior = hierarchy.path_posterior(path.without(doc_tally), host.without(path))
        posterior = _sigmoid(
            log_odds
            - math.log(base_rate / (1 - base_rate))
            + F.log(prior / (1 - prior))
        )
        probs = {
            "": posterior,
            "_text": doc_tally.good,
            "_host": hierarchy.host_posterior(host),
            "_path": prior,
        }
        # Round so that floating-point summation order across tasks does not change the classification.
        return [
            F.round(value, 9).alias(criterion + suffix)
            for suffix, value in probs.items()
        ]


def _site_tallies(text_scores: DataFrame, num_criteria: int) -> DataFrame:
    """Return one row per path with path and host totals. Both use partial aggregation before the shuffle."""
    prob_sums = F.array(
        *(F.sum(_sigmoid(F.col("log_odds")[index])) for index in range(num_criteria))
    )
    paths = text_scores.groupBy("site").agg(
        F.count("*").alias("path_count"), prob_sums.alias("path_good")
    )
    paths = materialize(paths.withColumn("host", F.struct("site.host")))
    prob_sums = F.array(
        *(F.sum(F.col("path_good")[index]) for index in range(num_criteria))
    )
    hosts = paths.groupBy("host").agg(
        F.sum("path_count").alias("host_count"), prob_sums.alias("host_good")
    )
    return lookup_join(paths, hosts, ["host"]).drop("host")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
