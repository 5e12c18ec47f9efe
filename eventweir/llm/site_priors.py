"""Empirical Bayes priors for document quality, based on other documents from the same path and host.

The rate of good documents in a path follows a beta distribution centered on its host's rate, which in turn follows
one centered on the corpus mean. The strength of each prior, as a pseudo-count of documents, is estimated from the
variance of the observed rates by the method of moments. Sites that differ no more than expected by chance get a
strong prior and are pooled. Where sites do differ, a sparse site is still shrunk toward its parent level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
_MIN_RATE = 1e-6


@dataclass(frozen=True)
class Tally:
    """A document count and the sum of those documents' probabilities of being good."""

    count: Column
    good: Column

    def without(self, other: Tally) -> Tally:
        return Tally(self.count - other.count, self.good - other.good)


@dataclass(frozen=True)
class Hierarchy:
    """Hierarchical model parameters: the corpus mean and the prior strengths at the host and path levels."""

    mean: float
    host_strength: float
    path_strength: float

    def host_posterior(self, host: Tally) -> Column:
        return (host.good + self.host_strength * self.mean) / (
            host.count + self.host_strength
        )

    def path_posterior(self, path: Tally, other_paths: Tally) -> Column:
        """Return a path's posterior rate. Its prior uses only the host's other paths, to avoid double counting.

        The less evidence the other paths provide about the host, the weaker the prior.
        """
        strength = 1 / (
            1 / self.path_strength + 1 / (other_paths.count + self.host_strength)
        )
        rate = (path.good + strength * self.host_posterior(other_paths)) / (
            path.count + strength
        )
        return F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))


def fit_hierarchy(sites_df: DataFrame, path: Tally, host: Tally) -> Hierarchy:
    """Fit the hierarchical model by nested ANOVA. `sites_df` has one row per path, with its path and host tallies."""
    (
        num_docs,
        num_good,
        num_paths,
        num_hosts,
        path_sum_sq,
        host_sum_sq,
        nested_size_sq,
        path_size_sq,
        host_size_sq,
    ) = sites_df.agg(
        F.sum(path.count),
        F.sum(path.good),
        F.count("*"),
        F.round(F.sum(path.count / host.count)),
        F.sum(path.good**2 / path.count),
        F.sum(path.good * host.good / host.count),
        F.sum(path.count**2 / host.count),
        F.sum(path.count**2),
        F.sum(path.count.cast("double") * host.count),
    ).first()
    if not num_docs:
        return Hierarchy(0.5, _MAX_STRENGTH, _MAX_STRENGTH)
    mean = min(max(num_good / num_docs, _MIN_RATE), 1 - _MIN_RATE)
    total_var = mean * (1 - mean)
    within_var = (
        (num_good - path_sum_sq) / (num_docs - num_paths)
        if num_docs > num_paths
        else total_var
    )
    path_var = _variance_component(
        path_sum_sq - host_sum_sq - (num_paths - num_hosts) * within_var,
        num_docs - nested_size_sq,
    )
    explained_sum_sq = (num_hosts - 1) * within_var + (
        nested_size_sq - path_size_sq / num_docs
    ) * path_var
    host_var = _variance_component(
        host_sum_sq - num_good**2 / num_docs - explained_sum_sq,
        num_docs - host_size_sq / num_docs,
    )
    return Hierarchy(
        mean,
        _prior_strength(total_var, host_var),
        _prior_strength(total_var - host_var, path_var),
    )


def _variance_component(excess_sum_sq: float, weight: float) -> float:
    """Estimate a variance component. A weight near 0 means that the level has no groups to compare."""
    return max(excess_sum_sq, 0.0) / weight if weight > 0.5 else 0.0


def _prior_strength(total_variance: float, between_variance: float) -> float:
    if between_variance <= 0:
        return _MAX_STRENGTH
    return min(max(total_variance / between_variance - 1, _MIN_STRENGTH), _MAX_STRENGTH)
