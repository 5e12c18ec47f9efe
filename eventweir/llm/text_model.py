"""Content-based document scoring, using logistic regression over hashed words and text statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.batches import to_list_array, iter_chunks, lengths, map_batches
from eventweir.llm.documents import select_id_and_text
from eventweir.llm.words import Words
from eventweir.session import cached

_WORD_BUCKETS = 2**17
_STEM_CHARACTERS = (3, 5)
_BYTE_VALUES = 256
_REPEAT_SIZES = (1, 3)
FEATURE_COUNT = _WORD_BUCKETS + _BYTE_VALUES + len(_REPEAT_SIZES)
_FIT_ITERATIONS = 300
_LASSO, _RIDGE = 0.27, 0.03
_EXAMPLE_SCHEMA = (
    "doc_id long, votes array<double>, features array<int>, values array<double>"
)
_DENSE_ROW_SCHEMA = "doc_id long, label double, row binary"


@dataclass(frozen=True)
class TextModel:
    """One linear model per criterion, with that criterion's positive rate in the training data."""

    weights: np.ndarray
    intercepts: np.ndarray
    base_rates: np.ndarray

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return one list per text, containing the log-odds that it meets each criterion."""
        row_ids, feature_ids, values = text_features(texts)
        scores = [
            np.bincount(row_ids, weights[feature_ids] * values, len(texts))
            for weights in self.weights
        ]
        return to_list_array(
            (np.transpose(scores) + self.intercepts).ravel(),
            np.full(len(texts), len(self.weights)),
        )


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format, as (text indices, feature indices, values).

    Each value is the square root of a relative frequency: that of a hashed lowercase word or stem, of a byte value,
    or of words in repeated n-grams.
    """
    words = Words.of(pc.ascii_lower(texts))
    contents = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    byte_counts = [
        np.bincount(np.frombuffer(content, np.uint8), minlength=_BYTE_VALUES)
        for content in contents
    ]
    text_stats = np.column_stack(
        [
            byte_counts / np.maximum(lengths(texts), 1)[:, None],
            *(
                words.in_repeats(size) / np.maximum(words.counts, 1)
                for size in _REPEAT_SIZES
            ),
        ]
    )
    rows, columns = np.nonzero(text_stats)
    buckets = (
        np.stack([words.hashes, *map(words.stem_hashes, _STEM_CHARACTERS)])
        % _WORD_BUCKETS
    ).astype(np.int64)
    word_indices, word_counts = np.unique(
        words.owners * FEATURE_COUNT + buckets, return_counts=True
    )
    flat_indices = np.append(
        word_indices, rows * FEATURE_COUNT + _WORD_BUCKETS + columns
    )
    frequencies = np.append(
        word_counts / words.counts[word_indices // FEATURE_COUNT],
        text_stats[rows, columns],
    )
    order = np.argsort(flat_indices, kind="stable")
    return *np.divmod(flat_indices[order], FEATURE_COUNT), np.sqrt(frequencies[order])


def fit_text_model(
    docs: DataFrame,
    labels: DataFrame,
    criteria: Sequence[str],
    max_rows: int,
    max_words: int,
) -> TextModel:
    """Fit on the `max_rows` labelled documents with the lowest id hashes, using `max_words` word buckets per criterion.

    `labels` has `doc_id` and a 0/1 or boolean column per criterion. Duplicate ids are resolved by majority vote; a
    tie or a null gives no label. If a criterion has only one class or no labels, every text gets its smoothed base
    rate.
    """
    label_means = F.array(*(F.avg(F.col(name).cast("double")) for name in criteria))
    votes_df = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        label_means.alias("votes")
    )
    matched_votes_df = votes_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_votes_df = matched_votes_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    train_df = select_id_and_text(docs).join(F.broadcast(sampled_votes_df), "doc_id")
    train_df = train_df.groupBy("doc_id", "votes").agg(F.min("text").alias("text"))
    with cached(map_batches(train_df, _featurize_batches, _EXAMPLE_SCHEMA)) as examples:
        fits = [
            _fit_criterion(examples, index, max_words) for index in range(len(criteria))
        ]
    return TextModel(*map(np.array, zip(*fits)))


def _fit_criterion(
    examples: DataFrame, criterion_index: int, max_words: int
) -> tuple[np.ndarray, float, float]:
    vote = F.col("votes")[criterion_index]
    labelled_df = examples.filter(vote != 0.5).withColumn(
        "label", (vote > 0.5).cast("double")
    )
    num_examples, num_positive = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (num_positive + 1) / (num_examples + 2)
    if num_positive in (0, num_examples):
        return np.zeros(FEATURE_COUNT), math.log(base_rate / (1 - base_rate)), base_rate
    selected_features = _select_features(
        labelled_df, num_examples, num_positive, max_words
    )
    dense_df = map_batches(
        labelled_df,
        lambda batches: _to_dense_rows(batches, selected_features),
        _DENSE_ROW_SCHEMA,
    )
    # The row and feature counts are both bounded, so the model can be fitted in a single task.
    solution = (
        dense_df.groupBy()
        .applyInArrow(
            _fit_logistic_regression, "weights array<double>, intercept double"
        )
        .first()
    )
    weights = np.zeros(FEATURE_COUNT)
    weights[selected_features] = solution.weights
    return weights, solution.intercept, base_rate


def _select_features(
    labelled_df: DataFrame, num_examples: int, num_positive: int, max_words: int
) -> np.ndarray:
    """Return the feature indices of all text statistics and of the word buckets most correlated with the label."""
    feature = F.col("features")
    value = F.col("values")
    entries_df = labelled_df.select(
        "label", F.inline(F.arrays_zip("features", "values"))
    ).filter(feature < _WORD_BUCKETS)
    covariance = F.sum(value * (F.col("label") - num_positive / num_examples))
    score = F.round(
        F.try_divide(
            covariance**2, F.sum(value * value) - F.sum(value) ** 2 / num_examples
        ),
        6,
    )
    ranked_df = (
        entries_df.groupBy(feature)
        .agg(score.alias("strength"))
        .orderBy(F.desc("strength"), feature)
    )
    return np.sort(
        [
            *(row.features for row in ranked_df.take(max_words)),
            *range(_WORD_BUCKETS, FEATURE_COUNT),
        ]
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch, "text")):
        row_ids, feature_ids, values = text_features(chunk["text"])
        counts = np.bincount(row_ids, minlength=len(chunk))
        columns = {
            "features": to_list_array(feature_ids.astype(np.int32), counts),
            "values": to_list_array(values, counts),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "votes": chunk["votes"], **columns}
        )


def _to_dense_rows(
    batches: Iterator[pa.RecordBatch], selected_features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Convert each example to a dense float32 vector of the selected features."""
    feature_to_column = np.full(FEATURE_COUNT, len(selected_features))
    feature_to_column[selected_features] = np.arange(len(selected_features))
    for chunk in (
        chunk for batch in batches for chunk in iter_chunks(batch, "features")
    ):
        matrix = np.zeros((len(chunk), len(selected_features) + 1), np.float32)
        row_ids = np.repeat(np.arange(len(chunk)), lengths(chunk["features"]))
        matrix[row_ids, feature_to_column[chunk["features"].flatten().to_numpy()]] = (
            chunk["values"].flatten().to_numpy()
        )
        rows = pa.array([row.tobytes() for row in matrix[:, :-1]], pa.binary())
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "label": chunk["label"], "row": rows}
        )


def _fit_logistic_regression(examples: pa.Table) -> pa.Table:
    """Fit an elastic net logistic regression on standardised features by accelerated proximal gradient (FISTA).

    The L1 penalty is scaled to the sampling noise, to keep the few informative features and drop words that
    correlate with the label only by chance.
    """
    order = pc.sort_indices(examples["doc_id"]).to_pylist()
    matrix = np.stack(
        [np.frombuffer(examples["row"][row].as_buffer(), np.float32) for row in order]
    )
    labels = examples["label"].to_numpy()[order].astype(np.float32)
    num_examples = len(order)
    means = matrix.mean(axis=0)
    matrix -= means
    stddevs = np.sqrt(np.einsum("ij,ij->j", matrix, matrix) / num_examples)
    stddevs[np.ptp(matrix, axis=0) == 0] = np.inf
    matrix /= stddevs

    step_size = 4 / max(float(np.linalg.norm(matrix.T @ matrix)) / num_examples, 1.0)
    lasso, ridge = (
        step_size * penalty / math.sqrt(num_examples) for penalty in (_LASSO, _RIDGE)
    )
    coefs = lookahead = np.zeros(matrix.shape[1] + 1, np.float32)
    for iteration in range(_FIT_ITERATIONS):
        errors = (
            1 + np.tanh((matrix @ lookahead[:-1] + lookahead[-1]) / 2)
        ) / 2 - labels
        next_coefs = (
            lookahead
            - step_size * np.append(errors @ matrix, errors.sum()) / num_examples
        )
        next_coefs[:-1] = (
            np.sign(next_coefs[:-1])
            * np.maximum(np.abs(next_coefs[:-1]) - lasso, 0)
            / (1 + ridge)
        )
        coefs, lookahead = next_coefs, next_coefs + iteration / (iteration + 3) * (
            next_coefs - coefs
        )
    weights = (coefs[:-1] / stddevs).astype(float)
    return pa.table(
        {"weights": [weights], "intercept": [float(coefs[-1] - weights @ means)]}
    )
