"""Quality filtering with count-based heuristics and a likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. Their counts in a trusted target corpus and the raw
corpus define two multinomials, as in "Data Selection for Language Models via Importance Resampling" (Xie et al.,
2023). A document's score is its log-likelihood ratio, divided by its n-gram count to normalise for length.
Documents are filtered by a fixed threshold rather than resampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.expressions import computed_once
from eventweir.llm.batches import to_struct_array, chunked_udf, iter_chunks, map_batches
from eventweir.llm.documents import select_id_and_text, text_or_empty
from eventweir.llm.words import WORD_PATTERN, Words
from eventweir.session import map_concurrently

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Settings for rejecting text below `min_words` or `min_score`, or above `max_repeat_percent` repeated words.

    Scores are in nats per n-gram; 0 means a text is equally likely under the target and raw corpora. The default
    threshold is negative to allow for clean text in languages or topics that are underrepresented in the target.
    `smoothing` is the pseudocount added to each target bucket; the raw corpus is smoothed in proportion to its size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.15
    ngram_sizes: tuple[int, ...] = (1, 2)
    buckets: int = 2**17
    smoothing: float = 8.0


def score_documents(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for each row of `docs`, using `trusted` as the target corpus.

    The columns are `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols` (characters from
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in
    trigrams that occur more than once), `base_failed`, `kept` and `score`.

    Null or empty text gets 0 for all counts and the score. Ids are passed through and may be null or duplicated;
    each duplicate row counts towards the corpus statistics. The score threshold is inclusive. If `trusted` has no
    words, every score is 0 and only the count-based heuristics apply. Other columns are ignored.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    scored = select_id_and_text(docs).select(
        "*", lines.alias("lines"), _verdict(docs, trusted, rules).alias("verdict")
    )
    return scored.select(
        "doc_id",
        "verdict.n_words",
        (F.length(text) - _count_characters(text, _WHITE_SPACE)).alias("word_chars"),
        _count_characters(text, _SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        *(
            f"verdict.{name}"
            for name in ("n_repeat_words", "base_failed", "kept", "score")
        ),
    )


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter `docs` to the rows that `score_documents` keeps, without shuffling them or changing their columns."""
    scored = docs.select(
        F.struct("*").alias("row"),
        computed_once(_verdict(docs, trusted, rules).alias("verdict")),
    )
    return scored.filter("verdict.kept").select("row.*")


def log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `trusted` to that in `docs`, computed over all rows."""
    raw, target = map_concurrently(
        docs.sparkSession, lambda df: bucket_counts(df, rules), [docs, trusted]
    )
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + rules.smoothing) / (expected + rules.smoothing))


def bucket_counts(docs: DataFrame, rules: QualityRules = QualityRules()) -> np.ndarray:
    """Count the n-grams in each hash bucket. Each task emits its partial counts once, a few hundred per row."""
    buckets_per_row = 512

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch, "text"):
                for buckets, _ in _bucket_ngrams(Words.of(chunk["text"]), rules):
                    counts += np.bincount(buckets, minlength=rules.buckets)
        if counts.any():
            row_starts = np.arange(0, rules.buckets, buckets_per_row)
            yield pa.record_batch(
                {"first": row_starts, "counts": np.split(counts, row_starts[1:])}
            )

    partial = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_partition,
        "first long, counts array<long>",
    )
    exploded = partial.repartition("first").select(
        "first", F.posexplode("counts").alias("offset", "count")
    )
    totals = (
        exploded.groupBy("first", "offset").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(rules.buckets, np.int64)
    counts[totals["first"].to_numpy() + totals["offset"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    return counts


def _verdict(docs: DataFrame, trusted: DataFrame, rules: QualityRules) -> Column:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(docs, trusted, rules)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        log_ratio_sums, ngram_counts = np.zeros((2, len(texts)))
        for buckets, starts in _bucket_ngrams(words, rules):
            log_ratio_sums += words.total(starts, broadcast_ratios.value[buckets])
            ngram_counts += words.total(starts)
        score = log_ratio_sums / np.maximum(ngram_counts, 1)
        repeats = words.in_repeats(_REPEAT_WINDOW)
        failed = (words.counts < rules.min_words) | (
            100 * repeats > rules.max_repeat_percent * words.counts
        )
        kept = ~failed & (score >= rules.min_score)
        return to_struct_array(
            n_words=words.counts,
            n_repeat_words=repeats,
            base_failed=failed,
            kept=kept,
            score=score,
        )

    schema = "n_words long, n_repeat_words long, base_failed boolean, kept boolean, score double"
    return chunked_udf(score_texts, schema)(text_or_empty())


def _bucket_ngrams(
    words: Words, rules: QualityRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for size in rules.ngram_sizes:
        hashes, starts = words.ngrams(size)
        yield (hashes % rules.buckets).astype(np.int64), starts


def _count_characters(text: Column, ascii_characters: str) -> Column:
    pattern = (
        "["
        + "".join(f"\\x{ord(character):02x}" for character in ascii_characters)
        + "]"
    )
    return (
        F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))
    ).cast("long")
