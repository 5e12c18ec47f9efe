"""Substring deduplication: find and remove exact or near-duplicate passages that also occur in an earlier document.

A quick search removes most of the duplicates:

1. Seeds are minimizers: the word k-mer with the smallest hash in each window, so both copies select the same ones.
2. Each seed is joined to its first occurrence in the corpus. A passage in a million documents therefore produces a
   million document pairs rather than a quadratic number.
3. The seeds of each pair are chained, and the chains are aligned word by word (`chaining`).
4. All seeds of an exact duplicate are shared, and such ranges are rare. Any part of them that alignment misses is
   compared window by window, so no run of `min_words` words remains in two documents.

Edits can break every minimizer, and a first occurrence may be only a fragment, so a full search covers what is uncut:

5. Every k-mer is a seed. Rare seeds are joined to all their earlier occurrences.
6. Common seeds are linked to seeds about one passage length away, so that no fragment contains both (`seed_links`).
   A link is matched against the first document containing it and then, while it remains uncut, against progressively
   more until none are left. If there are many, candidates are limited to documents that contain one of a few rare
   phrases near the link, as any valid source must (`witnesses`).
7. Around each chain of a candidate pair, even a single seed, all shared k-mers are chained and aligned.
   A word overlap count first filters out pairs and chains that share too few words to align.

Seeds and word hashes are shuffled; texts only if they have passages to remove. Links and pairs can grow faster than
the corpus, so they are processed in batches, each of which releases its shuffle data before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.batches import (
    to_list_array,
    to_struct_array,
    chunked_udf,
    lengths,
    map_batches,
    mix64,
)
from eventweir.llm.chaining import (
    Run,
    align,
    build_chains,
    merge_seeds,
    find_seeds_near_chain,
)
from eventweir.llm.documents import document_key, select_id_and_text, join_findings
from eventweir.llm.passage_search import PassageSearch
from eventweir.llm.seed_buckets import bucket_count, reduce_buckets
from eventweir.llm.seed_links import (
    DEEP,
    EDGE,
    LINK_SCHEMA,
    UNCUT,
    index_ranges,
    linked_seeds,
    links_of,
)
from eventweir.llm.shared_words import may_align
from eventweir.llm.witnesses import (
    POSTING_SCHEMA,
    PHRASE_DTYPE,
    dealt_phrases,
    holders_in_bucket,
)
from eventweir.llm.words import Words, window_hashes
from eventweir.operators.bloom import BloomFilter
from eventweir.operators.keyed import union_by_name
from eventweir.session import get_shuffle_partitions
from eventweir.sources.files import WriteResult
from eventweir.sources.scratch import ScratchSpace
from eventweir.thresholds import DOCUMENTS_PER_BATCH

_RUN_TYPE = "struct<start int, source_start int, length int>"
_ALIGNMENT_TYPE = "struct<start int, end int, source_start int, similarity double>"
_PASSAGE_TYPE = (
    "struct<start int, end int, source_id long, source_start int, similarity double>"
)
_SHARED_SEEDS_TYPE = "array<struct<start int, source_start int>>"
_PAIR = ["doc_id", "source_id"]
_PART = ["doc_id", "part"]
_CUTS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<i8"), ("doc_id", "<i8"), ("content", "<i8"), ("start", "<i8")]
)
# `mark` packs a seed's start position into the high bits and its state into the low bits.
_MARKED = np.dtype(
    [("hash", "<u4"), ("mark", "<u4"), ("doc_id", "<i8"), ("content", "<i8")]
)
_STATE_BITS = 2
_UNRESOLVED_SEEDS_SCHEMA = """doc_id long, content long, start int, state byte, seed int, family int, common boolean, wanted boolean,
    earlier array<struct<source_id long, source_start int>>"""
# Shuffling all k-mers of a text takes about twice as much space as the text itself.
_KMER_PASSES = 2
# Seeds with more occurrences than this are matched through links, which produces far fewer pairs.
_RARE_OCCURRENCES = 16
# The number of links, links with their phrases, or pairs with their words that takes about as much shuffle space as a
# text of a few hundred words.
_LINKS_PER_DOCUMENT = 16
_EXCERPTS_PER_DOCUMENT = 0.25
_PAIRS_PER_DOCUMENT = 2
# With fewer excerpts per bucket, each shuffled row would carry only a few phrases.
_EXCERPTS_PER_BUCKET = 512
# Each pass multiplies the number of candidates checked for a link that is still uncut by this factor.
_WIDENING = 64
# Seeds spanning more words than this are chained before fetching any words, to skip the words between chains.
_SCREENED_WORDS = 512


def dedup_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `text`, `removed_words` and `passages` for each input row.

    A passage is the zero-based word range [`start`, `end`) that matches a document with a smaller id, `source_id`,
    at `source_start` with the given `similarity`. Passages may overlap. The earliest document keeps its copy, and
    repeats within one id are not removed, so duplicate rows get identical results. Rows with a null id are never
    matched. Texts without passages, including null and empty ones, are returned unchanged. Other columns are ignored.
    """
    return _with_passages_removed(docs, search).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.coalesce("cut.text", "row.text").alias("text"),
        F.coalesce("cut.removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("passages", F.array().cast(f"array<{_PASSAGE_TYPE}>")).alias(
            "passages"
        ),
    )


def cut_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_passages`, preserving other columns and dropping rows that lose every word."""
    retained = _with_passages_removed(docs, search).filter(
        ~F.col("cut.text").eqNullSafe("")
    )
    row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    return retained.select(row.alias("row")).select("row.*")


def _with_passages_removed(docs: DataFrame, search: PassageSearch) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        key = _compact_document_key(docs)
        texts = (
            select_id_and_text(docs)
            .filter(F.col("doc_id").isNotNull())
            .withColumn("key", key)
        )
        passages = _full_search(
            texts, _quick_search(texts, search, scratch), search, scratch
        )
        passage = F.struct("start", "end", "source_id", "source_start", "similarity")
        by_document = passages.groupBy("key").agg(
            F.sort_array(F.collect_set(passage)).alias("passages")
        )
        rows = join_findings(docs, by_document, key)
    text_to_clean = F.when(
        F.col("passages").isNotNull(), F.col("row.text").cast("string")
    )
    cleaned = chunked_udf(_remove_word_ranges, "text string, removed_words long")(
        text_to_clean, "passages.start", "passages.end"
    )
    return rows.select("row", "passages", F.explode(F.array(cleaned)).alias("cut"))


def _compact_document_key(docs: DataFrame) -> Column:
    """Return `document_key`, with `content` set to zero if ids are unique so that it adds no space per seed."""
    id_counts = select_id_and_text(docs).groupBy("doc_id").count()
    if not id_counts.filter("doc_id IS NOT NULL AND count > 1").isEmpty():
        return document_key()
    return F.expr("struct(bigint(doc_id) AS doc_id, 0L AS content)").alias("key")


def _quick_search(
    texts: DataFrame, search: PassageSearch, output_scratch: ScratchSpace
) -> DataFrame:
    with ScratchSpace(texts.sparkSession) as scratch:
        rows = texts.select("key.*", "text")
        shared_seeds = _with_first_occurrence(
            rows, partial(_extract_seeds, search=search), ["text"], scratch
        )
        pairs = _group_seeds_by_pair(
            shared_seeds.withColumn("uncut", F.lit(True)),
            search,
            search.min_chain_words,
        ).filter("enough")
        chains = scratch.keep(_chain_pairs(pairs, search, search.min_chain_words))
        shared_ranges = scratch.keep(_find_shared_ranges(shared_seeds, search))
        scratch.release(shared_seeds)

        ids = _doc_and_source_ids(chains.rows).union(
            shared_ranges.rows.select("doc_id")
        )
        hashed_docs = scratch.keep(
            _hash_document_words(texts, ids, 2 * chains.count + shared_ranges.count)
        ).rows
        aligned = scratch.keep(_align_chains(chains, hashed_docs, search)).rows
        return output_scratch.keep(
            aligned.unionByName(
                _find_verbatim_passages(
                    shared_ranges.rows, hashed_docs, aligned, search, scratch
                )
            )
        ).rows


def _full_search(
    texts: DataFrame, passages: DataFrame, search: PassageSearch, scratch: ScratchSpace
) -> DataFrame:
    """Extend `passages` with those found around shared seeds that are still uncut."""
    doc_seeds, rare_pairs = _find_unresolved_seeds(texts, passages, search, scratch)
    links = _find_shared_links(doc_seeds, search, scratch)
    batch_size = _batch_size(doc_seeds, _PAIRS_PER_DOCUMENT)
    ids = _doc_and_source_ids(rare_pairs.rows.filter("enough")).union(
        links.rows.select("doc_id")
    )
    hashed_docs = scratch.keep(_hash_document_words(texts, ids, doc_seeds.count)).rows
    postings = _rank_phrase_postings(
        links.rows, doc_seeds, hashed_docs, passages, search, scratch
    )
    scratch.release(doc_seeds.rows)

    uncut_links = _join_cuts(links.rows.filter("uncut"), passages)
    ranks = range(1)
    matches = _match_by_witness(postings, postings, ranks).unionByName(
        _match_known_sources(links.rows.filter("crowded"), passages)
    )
    shared_seeds = (
        rare_pairs.rows.filter("enough")
        .drop("enough")
        .unionByName(_collect_matched_seeds(uncut_links, matches, links.rows, search))
    )
    while True:
        passages = _with_additional_passages(
            hashed_docs,
            passages,
            shared_seeds,
            rare_pairs.rows.filter("NOT enough"),
            batch_size,
            search,
            scratch,
        )
        ranks = range(ranks.stop, ranks.stop * _WIDENING)
        pending = uncut_links.drop("cuts").join(
            postings.filter(f"witness AND rank > {ranks.start}"), _PART, "left_semi"
        )
        remaining = scratch.keep(
            _filter_uncut_links(_join_cuts(pending, passages), search)
        )
        if not remaining.count:
            return passages
        uncut_links = remaining.rows
        shared_seeds = _collect_matched_seeds(
            uncut_links,
            _match_by_witness(
                postings.join(uncut_links, _PART, "left_semi"), postings, ranks
            ),
            links.rows,
            search,
        )


def _find_unresolved_seeds(
    texts: DataFrame,
    passages: DataFrame,
    search: PassageSearch,
    output_scratch: ScratchSpace,
) -> tuple[WriteResult, WriteResult]:
    """Return, per document, the `seeds` uncut or at a cut's edge after their first document, and the rare-seed pairs.

    These are a small fraction of all k-mers, so they are selected within hash buckets.
    """
    rows = join_findings(texts, _cuts(passages), F.col("key")).select(
        "key.*", "row.text", "cuts"
    )
    bucket_fn = partial(
        _bucket_kmers, search=search, buckets=bucket_count(texts.sparkSession)
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        pass_fns = (
            partial(bucket_fn, portion=pass_index) for pass_index in range(_KMER_PASSES)
        )
        batches = (
            reduce_buckets(
                rows,
                "text",
                pass_fn,
                _MARKED,
                _unresolved_seeds_in_bucket,
                _UNRESOLVED_SEEDS_SCHEMA,
            )
            for pass_fn in pass_fns
        )
        seeds = union_by_name(scratch.keep(batch).rows for batch in batches)
        seed_list = F.collect_list(
            F.struct("seed", "family", "start", "state", "common", "wanted")
        ).alias("seeds")
        doc_seeds = output_scratch.keep(
            seeds.repartition("doc_id").groupBy("doc_id", "content").agg(seed_list)
        )
        rare_matches = seeds.selectExpr(
            "doc_id", "start", f"state = {UNCUT} AS uncut", "inline(earlier)"
        )
        return doc_seeds, output_scratch.keep(
            _group_seeds_by_pair(rare_matches, search, search.seed_words)
        )


def _find_shared_links(
    doc_seeds: WriteResult, search: PassageSearch, scratch: ScratchSpace
) -> WriteResult:
    """Return links that are `uncut` after their first document, with all occurrences up to the last uncut one."""
    linkable_docs = doc_seeds.rows.filter(
        "array_contains(seeds.common, true) AND array_contains(seeds.wanted, true)"
    )
    all_links = scratch.keep(
        map_batches(linkable_docs, partial(links_of, search=search), LINK_SCHEMA)
    )

    def filter_shared(links: DataFrame) -> WriteResult:
        id_bounds = F.min("doc_id").alias("first_id"), F.max(
            F.when(F.col("uncut"), F.col("doc_id"))
        ).alias("last")
        link_stats = links.groupBy("link").agg(
            *id_bounds, (F.count("*") > _RARE_OCCURRENCES).alias("crowded")
        )
        last_ids = scratch.keep(link_stats.filter("first_id < last").drop("first_id"))
        joined = _prefilter_by_membership(links, last_ids, "link").join(
            last_ids.rows, "link"
        )
        result = scratch.keep(joined.filter("doc_id <= last").drop("last"))
        scratch.release(last_ids.rows)
        return result

    batches = [
        filter_shared(links)
        for links in _split_into_batches(
            all_links, "link", _batch_size(doc_seeds, _LINKS_PER_DOCUMENT)
        )
    ]
    scratch.release(all_links.rows)
    return WriteResult(
        union_by_name(batch.rows for batch in batches),
        sum(batch.count for batch in batches),
    )


def _rank_phrase_postings(
    links: DataFrame,
    doc_seeds: WriteResult,
    hashed_docs: DataFrame,
    passages: DataFrame,
    search: PassageSearch,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build ranked postings for link matching: a `witness` row matches rows with the same `phrase` and a lower `rank`.

    A link that is not `crowded` serves as its own witness phrase.
    """
    spark = links.sparkSession
    frequent_links = links.filter("crowded").drop("hashes")
    count = frequent_links.count()
    bucket_fn = partial(
        dealt_phrases,
        search=search,
        buckets=min(count // _EXCERPTS_PER_BUCKET + 1, bucket_count(spark)),
    )

    def rank_batch(batch: DataFrame) -> DataFrame:
        doc_filter = BloomFilter(batch, ["doc_id"], count)
        excerpts = scratch.keep(
            _with_excerpts(
                _join_cuts(batch, passages),
                doc_filter,
                doc_seeds.rows,
                hashed_docs,
                search,
            )
        ).rows
        # Sort by link so that each chunk can tell which phrases are rare among the documents sharing its links.
        sorted_excerpts = excerpts.repartitionByRange(
            get_shuffle_partitions(spark), "link", "doc_id"
        ).sortWithinPartitions("link")
        postings = scratch.keep(
            reduce_buckets(
                sorted_excerpts,
                "words",
                bucket_fn,
                PHRASE_DTYPE,
                holders_in_bucket,
                POSTING_SCHEMA,
            )
        ).rows
        scratch.release(excerpts)
        return postings

    rank = "row_number() OVER (PARTITION BY link ORDER BY doc_id, part) - 1L AS rank"
    rare_postings = links.filter("NOT crowded").selectExpr(
        "link AS phrase", "doc_id", "part", "uncut AS witness", rank
    )
    batches = (
        _split_into_batches(
            WriteResult(frequent_links, count),
            "link",
            _batch_size(doc_seeds, _EXCERPTS_PER_DOCUMENT),
        )
        if count
        else []
    )
    return union_by_name([scratch.keep(rare_postings).rows, *map(rank_batch, batches)])


def _with_excerpts(
    links: DataFrame,
    doc_filter: BloomFilter,
    doc_seeds: DataFrame,
    hashed_docs: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Add the `words` within `reseed_margin` of each link, their start `offset`, and the `nearby` seeds."""
    offset = F.greatest(F.array_min("ends.heads") - search.reseed_margin, F.lit(0))
    stop = F.array_max("ends.tails") + search.seed_words + search.reseed_margin
    seeds = doc_filter.possible(
        doc_seeds.selectExpr("doc_id", "content", "seeds.start AS nearby")
    )
    rows = links.withColumns({"offset": offset, "stop": stop}).join(
        seeds, ["doc_id", "content"]
    )
    rows = rows.join(
        doc_filter.possible(hashed_docs.select("key.*", "words")), ["doc_id", "content"]
    )
    nearby = F.filter(
        "nearby",
        lambda start: start.between(F.col("offset") - search.seed_words, F.col("stop")),
    )
    return rows.withColumns(
        {"words": _word_range(F.col("offset"), F.col("stop")), "nearby": nearby}
    )


def _filter_uncut_links(links: DataFrame, search: PassageSearch) -> DataFrame:
    """Keep links with a seed that is not contained in any of their `cuts` and is far enough from the opposite end."""

    def is_uncut(start: Column, span: Column) -> Column:
        return (span >= search.link_words.start) & ~_is_cut(
            start, start + search.seed_words
        )

    head_uncut = F.exists(
        "ends.heads",
        lambda start: is_uncut(start, F.element_at("ends.tails", -1) - start),
    )
    tail_uncut = F.exists(
        "ends.tails",
        lambda start: is_uncut(start, start - F.element_at("ends.heads", 1)),
    )
    return links.filter(head_uncut | tail_uncut)


def _match_by_witness(
    queries: DataFrame, postings: DataFrame, ranks: range
) -> DataFrame:
    """Match each link in `queries` to earlier documents' postings for its witness phrases, within the given `ranks`."""
    sources = postings.filter(F.col("rank").between(ranks[0], ranks[-1]))
    sources = sources.selectExpr("phrase", "doc_id AS source_id", "part AS source_part")
    matches = (
        queries.filter(f"witness AND rank > {ranks.start}")
        .join(sources, "phrase")
        .filter("source_id < doc_id")
    )
    return matches.select(*_PART, "source_id", "source_part")


def _match_known_sources(links: DataFrame, passages: DataFrame) -> DataFrame:
    """Match each uncut link to the same link in its document's known sources, which may match beyond witness range."""
    sources = links.selectExpr("link", "doc_id AS source_id", "part AS source_part")
    queries = links.filter("uncut").join(
        passages.select("key.doc_id", "source_id").distinct(), "doc_id"
    )
    return queries.join(sources, ["link", "source_id"]).select(
        *_PART, "source_id", "source_part"
    )


def _collect_matched_seeds(
    uncut: DataFrame, matches: DataFrame, links: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the `seeds` that the `uncut` links share with their matched source links."""
    sources = links.selectExpr(
        "doc_id AS source_id", "part AS source_part", "ends AS source", "hashes AS held"
    )
    joined = (
        matches.distinct()
        .join(sources, ["source_id", "source_part"])
        .join(uncut, _PART)
    )
    seeds_udf = chunked_udf(partial(linked_seeds, search=search), _SHARED_SEEDS_TYPE)
    seeds = seeds_udf(
        "ends.heads",
        "ends.tails",
        "hashes",
        "source.heads",
        "source.tails",
        "held",
        "cuts",
    )
    return joined.select("doc_id", "source_id", seeds.alias("seeds"))


def _with_additional_passages(
    words: DataFrame,
    passages: DataFrame,
    shared_seeds: DataFrame,
    weak_seeds: DataFrame,
    batch_size: int,
    search: PassageSearch,
    output_scratch: ScratchSpace,
) -> DataFrame:
    """Extend `passages` with those around `shared_seeds` that it does not yet cover, each with its earliest source.

    `weak_seeds` do not create candidate pairs; they only extend the chains of existing pairs.
    """

    def find_new_passages(batch: DataFrame) -> DataFrame:
        chains = scratch.keep(
            _chain_pairs(
                _filter_pairs_by_overlap(batch, hashed_docs.rows, search),
                search,
                search.seed_words,
            )
        )
        aligned = _align_chains(chains, hashed_docs.rows, search, reseed=True).join(
            _cuts(passages), "key", "left"
        )
        uncovered = aligned.filter(~_is_cut(F.col("start"), F.col("end"))).groupBy(
            "key", "start", "end"
        )
        earliest = uncovered.agg(
            F.min(F.struct("source_id", "source_start", "similarity")).alias("source")
        )
        new_passages = output_scratch.keep(
            earliest.select("key", "start", "end", "source.*")
        ).rows
        scratch.release(chains.rows)
        return new_passages

    with ScratchSpace(words.sparkSession) as scratch:
        seeds = F.flatten(F.collect_set("seeds")).alias("seeds")
        pairs = scratch.keep(
            shared_seeds.groupBy("doc_id", "source_id")
            .agg(seeds)
            .filter("size(seeds) > 0")
        )
        if not pairs.count:
            return passages
        extra_seeds = BloomFilter(pairs.rows, _PAIR, pairs.count).possible(
            weak_seeds.selectExpr(*_PAIR, "seeds AS more")
        )
        pairs = pairs.rows.join(extra_seeds, _PAIR, "left").selectExpr(
            *_PAIR, "coalesce(concat(seeds, more), seeds) AS seeds"
        )
        pairs = scratch.keep(pairs)
        candidate_docs = BloomFilter(
            _doc_and_source_ids(pairs.rows), ["doc_id"], 2 * pairs.count
        ).possible(words)
        hashed_docs = scratch.keep(candidate_docs.join(_cuts(passages), "key", "left"))
        return union_by_name(
            [
                passages,
                *map(
                    find_new_passages, _split_into_batches(pairs, "doc_id", batch_size)
                ),
            ]
        )


def _split_into_batches(
    table: WriteResult, column: str, batch_size: int
) -> list[DataFrame]:
    """Hash-partition `table` on `column` into batches of about `batch_size` rows, keeping equal values together."""
    num_batches = max(math.ceil(table.count / batch_size), 1)
    return [
        table.rows.filter(F.pmod(F.xxhash64(column), F.lit(num_batches)) == index)
        for index in range(num_batches)
    ]


def _batch_size(doc_seeds: WriteResult, per_document: float) -> int:
    """Return a batch size proportional to the corpus size, with a lower bound for small corpora."""
    return math.ceil(
        per_document * max(doc_seeds.count, DOCUMENTS_PER_BATCH.of(doc_seeds.rows), 1)
    )


def _cuts(passages: DataFrame) -> DataFrame:
    return passages.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )


def _join_cuts(links: DataFrame, passages: DataFrame) -> DataFrame:
    return links.join(
        _cuts(passages).select("key.*", "cuts"), ["doc_id", "content"], "left"
    )


def _is_cut(start: Column, end: Column) -> Column:
    """Check whether a word range is fully contained in one of the ranges in the nullable `cuts` column."""
    return F.exists(
        "cuts", lambda cut: (cut["start"] <= start) & (end <= cut["end"])
    ).eqNullSafe(True)


def _doc_and_source_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(doc_id, source_id)) AS doc_id")


def _prefilter_by_membership(
    rows: DataFrame, members: WriteResult, column: str
) -> DataFrame:
    """Bloom-filter `rows` before any shuffle to those whose `column` is in `members`, allowing false positives."""
    return BloomFilter(members.rows, [column], members.count).possible(rows)


def _hash_document_words(
    texts: DataFrame, ids: DataFrame, expected_count: int
) -> DataFrame:
    """Return the word hashes of the documents in `ids`, using a Bloom filter sized for `expected_count` ids."""
    candidate_docs = BloomFilter(ids, ["doc_id"], expected_count).possible(texts)
    return candidate_docs.select(
        "doc_id", "key", chunked_udf(_word_hashes, "binary")("text").alias("words")
    )


def _with_first_occurrence(
    rows: DataFrame,
    seeds_of: Callable[..., pa.Array],
    columns: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return seeds shared across documents, each with the `source_id` and `source_start` of its first occurrence."""
    bucket_fn = partial(
        _bucket_seed_occurrences,
        seeds_of=seeds_of,
        columns=columns,
        buckets=bucket_count(rows.sparkSession),
    )
    schema = "doc_id long, content long, start int, source_id long, source_start int"
    return scratch.keep(
        reduce_buckets(
            rows,
            columns[0],
            bucket_fn,
            _OCCURRENCE_DTYPE,
            _shared_seeds_in_bucket,
            schema,
        )
    ).rows


def _group_seeds_by_pair(
    shared_seeds: DataFrame, search: PassageSearch, shortest: int
) -> DataFrame:
    """Collect `seeds` per document pair. `enough` requires an `uncut` seed and a source span of `shortest` words."""
    pairs = (
        shared_seeds.filter("source_id < doc_id")
        .repartition("doc_id", "source_id")
        .groupBy("doc_id", "source_id")
    )
    span, source_span = (
        F.max(name) - F.min(name) + search.seed_words
        for name in ("start", "source_start")
    )
    is_candidate = (
        F.bool_or("uncut")
        & (span >= search.min_chain_words)
        & (source_span >= shortest)
    )
    return pairs.agg(
        F.collect_set(F.struct("start", "source_start")).alias("seeds"),
        is_candidate.alias("enough"),
    )


def _filter_pairs_by_overlap(
    pairs: DataFrame, hashed_docs: DataFrame, search: PassageSearch
) -> DataFrame:
    """Drop pairs that share too few words near their seeds to produce a new passage."""

    def seed_span(field: str) -> Column:
        return F.array_max(f"seeds.{field}") - F.array_min(f"seeds.{field}")

    def excerpt_start(field: str) -> Column:
        return F.greatest(
            F.array_min(f"seeds.{field}") - search.reseed_margin, F.lit(0)
        )

    def extract_excerpt(field: str) -> Column:
        return _word_range(
            excerpt_start(field),
            F.array_max(f"seeds.{field}") + search.seed_words + search.reseed_margin,
        )

    is_short_span = (
        F.greatest(seed_span("start"), seed_span("source_start")) <= _SCREENED_WORDS
    )
    with_source = pairs.filter(is_short_span).join(
        hashed_docs.selectExpr("doc_id AS source_id", "words"), "source_id"
    )
    joined = with_source.select(
        *pairs.columns, extract_excerpt("source_start").alias("source")
    ).join(hashed_docs, "doc_id")
    check_overlap = partial(
        may_align, min_words=search.min_words, min_similarity=search.min_similarity
    )
    has_overlap = chunked_udf(check_overlap, "boolean")(
        extract_excerpt("start"), "source", excerpt_start("start"), "cuts"
    )
    return (
        joined.filter(has_overlap)
        .select(pairs.columns)
        .union(pairs.filter(~is_short_span))
        .dropDuplicates(["doc_id", "source_id"])
    )


def _chain_pairs(pairs: DataFrame, search: PassageSearch, shortest: int) -> DataFrame:
    """Chain the seeds of each pair, returning one row per chain of at least `shortest` words."""
    chain_udf = chunked_udf(
        partial(_chain_kernel, search=search, shortest=shortest),
        f"array<array<{_RUN_TYPE}>>",
    )
    return pairs.select(
        "doc_id",
        "source_id",
        F.explode(chain_udf("seeds.start", "seeds.source_start")).alias("runs"),
    )


def _align_chains(
    chains: WriteResult,
    hashed_docs: DataFrame,
    search: PassageSearch,
    reseed: bool = False,
) -> DataFrame:
    """Align chains into passages, fetching only each chain's words plus a margin of `min_words` on either side.

    With `reseed`, the margin is `reseed_margin` and all seeds in the fetched words are chained again.
    `hashed_docs` must then include the existing `cuts`, and passages contained in one of them may be omitted.
    """
    margin = search.reseed_margin if reseed else search.min_words

    def extract_excerpt(field: str) -> Column:
        last_run = F.element_at("runs", -1)
        start = F.greatest(F.col("runs")[0][field] - margin, F.lit(0))
        words = _word_range(start, last_run[field] + last_run["length"] + margin)
        return F.struct(start.alias("start"), words.alias("words"))

    sources = _prefilter_by_membership(
        hashed_docs.selectExpr("doc_id AS source_id", "words"), chains, "source_id"
    )
    with_source = (
        chains.rows.join(sources, "source_id")
        .withColumn("source", extract_excerpt("source_start"))
        .drop("words")
    )
    # Chains are small but expensive to align, so their partitions must not be coalesced by size.
    with_source = with_source.repartition(
        get_shuffle_partitions(hashed_docs.sparkSession), "doc_id"
    )
    joined = with_source.join(
        _prefilter_by_membership(hashed_docs, chains, "doc_id"), "doc_id"
    ).withColumn("text", extract_excerpt("start"))
    align_udf = chunked_udf(
        partial(_alignment_kernel, search=search, reseed=reseed),
        f"array<{_ALIGNMENT_TYPE}>",
    )
    alignments = align_udf(
        "text.words",
        "text.start",
        "source.words",
        "source.start",
        "runs",
        *["cuts"] * reseed,
    )
    return joined.select("key", "source_id", F.inline(alignments))


def _find_shared_ranges(shared_seeds: DataFrame, search: PassageSearch) -> DataFrame:
    """Find word ranges that may contain an exact duplicate because the minimizer of every window is shared."""
    islands = _find_islands(
        shared_seeds.select("doc_id", "start"), ["doc_id"], search.window
    )
    start = F.greatest(F.col("first") - (search.window - 1), F.lit(0))
    end = F.col("last") + search.window - 1 + search.seed_words
    return islands.select("doc_id", start.alias("start"), end.alias("end")).filter(
        f"end - start >= {search.min_words}"
    )


def _find_verbatim_passages(
    shared_ranges: DataFrame,
    hashed_docs: DataFrame,
    aligned: DataFrame,
    search: PassageSearch,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find exact duplicates made of `min_words` windows that alignment left uncut in both document and source."""
    rows = shared_ranges.join(hashed_docs, "doc_id").withColumn(
        "words", _word_range(F.col("start"), F.col("end"))
    )
    rows = scratch.keep(rows.join(_cuts(aligned), "key", "left")).rows
    rows = rows.selectExpr(
        "key.*", "words", "start AS offset", "cuts.start AS starts", "cuts.end AS ends"
    )
    extract_windows = partial(_uncut_windows, size=search.min_words)
    columns = ["words", "offset", "starts", "ends"]
    duplicates = _with_first_occurrence(rows, extract_windows, columns, scratch).filter(
        "source_id < doc_id"
    )
    source_start = F.min_by("source_start", "start").alias("source_start")
    return _find_islands(
        duplicates, ["doc_id", "content", "source_id"], 1, source_start
    ).selectExpr(
        "struct(doc_id, content) AS key",
        "source_id",
        "first AS start",
        f"last + {search.min_words} AS end",
        "source_start",
        "1D AS similarity",
    )


def _find_islands(
    rows: DataFrame, by: Sequence[str], max_step: int, *extra_aggs: Column
) -> DataFrame:
    """Return the `first` and `last` of each run of `start` values at most `max_step` apart within a document."""
    window = Window.partitionBy(*by).orderBy("start")
    is_island_start = F.col("start") - F.lag("start").over(window) > max_step
    numbered = rows.withColumn("opens", is_island_start).withColumn(
        "island", F.count_if("opens").over(window)
    )
    return numbered.groupBy(*by, "island").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), *extra_aggs
    )


def _word_range(start: Column, end: Column) -> Column:
    """Slice the `words` column, which stores a four-byte hash per word."""
    return F.substring("words", 4 * start + 1, 4 * (end - start))


def _word_hashes(texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    return pa.array(
        [
            hashes.tobytes()
            for hashes in _split_by_counts(words.hashes.astype("<u4"), words.counts)
        ],
        pa.binary(),
    )


def _extract_seeds(texts: pa.Array, search: PassageSearch) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    hashes = window_hashes(words.hashes, search.seed_words)
    windows = words.starts(search.seed_words + search.window - 1)
    is_minimizer = np.zeros(len(hashes), bool)
    if len(windows):
        is_minimizer[
            windows + sliding_window_view(hashes, search.window).argmin(axis=1)[windows]
        ] = True
    positions = (
        np.arange(len(hashes))
        - (np.cumsum(words.counts) - words.counts)[words.owners[: len(hashes)]]
    )
    # In a run of one repeated word, every window selects a new minimizer; one per window length is enough.
    is_repeat = is_minimizer[1:] & is_minimizer[:-1] & (hashes[1:] == hashes[:-1])
    is_minimizer[1:-1] &= ~(is_repeat[1:] & is_repeat[:-1]) | (
        positions[1:-1] % search.window == 0
    )
    selected = np.flatnonzero(is_minimizer)
    seeds = to_struct_array(
        seed=hashes[selected].view(np.int64), start=positions[selected].astype(np.int32)
    )
    return to_list_array(seeds, words.total(selected))


def _bucket_seed_occurrences(
    chunk: pa.RecordBatch,
    seeds_of: Callable[..., pa.Array],
    columns: Sequence[str],
    buckets: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids and occurrence records of the seeds in a chunk."""
    seed_lists = seeds_of(*(chunk[name] for name in columns))
    seeds, starts = (field.to_numpy() for field in seed_lists.flatten().flatten())
    return seeds % buckets, np.rec.fromarrays(
        [seeds, *_keys(chunk, lengths(seed_lists)), starts], _OCCURRENCE_DTYPE
    )


def _shared_seeds_in_bucket(_: int, places: np.ndarray) -> pa.Table:
    places, group_starts, counts = _group_repeated_records(places, "seed", "start")
    doc_ids = places["doc_id"].copy()
    starts = places["start"].astype(np.int32)
    first_indices = np.repeat(group_starts, counts)
    columns = {"doc_id": doc_ids, "content": places["content"].copy(), "start": starts}
    occurrences = pa.table(
        columns
        | {"source_id": doc_ids[first_indices], "source_start": starts[first_indices]}
    )
    return occurrences.filter(
        np.repeat(doc_ids[group_starts] < doc_ids[group_starts + counts - 1], counts)
    )


def _bucket_kmers(
    chunk: pa.RecordBatch, search: PassageSearch, buckets: int, portion: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of a chunk's k-mers for pass `portion`, and records of their low hash bits and marks."""
    words = Words.of(pc.ascii_lower(chunk["text"]))
    cuts = chunk["cuts"]
    states = np.full(len(words.owners), UNCUT, np.int8)
    edge_width = search.link_words.stop
    doc_offsets = np.cumsum(words.counts) - words.counts
    doc_indices = np.repeat(np.arange(len(chunk)), lengths(cuts))
    for doc_index, start, end in zip(
        doc_indices, *(field.to_pylist() for field in cuts.flatten().flatten())
    ):
        cut_states = states[
            doc_offsets[doc_index]
            + start : doc_offsets[doc_index]
            + end
            - search.seed_words
            + 1
        ]
        cut_states[cut_states == UNCUT] = EDGE
        cut_states[
            edge_width if start else 0 : (
                -edge_width if end < words.counts[doc_index] else None
            )
        ] = DEEP
    hashes, positions = words.ngrams(search.seed_words)
    bucket_ids = (hashes >> 32).astype(np.uint32) % buckets
    selected = np.flatnonzero(bucket_ids % _KMER_PASSES == portion)
    positions = positions[selected]
    counts = np.diff(np.searchsorted(positions, doc_offsets), append=len(positions))
    marks = ((positions - np.repeat(doc_offsets, counts)) << _STATE_BITS) + states[
        positions
    ]
    return bucket_ids[selected], np.rec.fromarrays(
        [hashes[selected].astype(np.uint32), marks, *_keys(chunk, counts)], _MARKED
    )


def _unresolved_seeds_in_bucket(_: int, marks: np.ndarray) -> pa.Table:
    """Return all occurrences of seeds that are uncut (`wanted`) or at a cut's edge after their first document.

    `family` is a hash of all the seed's document ids for a rare seed, and their minimum hash for a common one.
    A rare seed also lists its occurrences in `earlier` documents, unless it lies deep inside a cut.
    """
    marks, group_starts, counts = _group_repeated_records(marks, "hash")
    doc_ids = marks["doc_id"].copy()
    group_ids = np.repeat(np.arange(len(group_starts)), counts)
    starts = (marks["mark"] >> _STATE_BITS).astype(np.int32)
    states = (marks["mark"] % 2**_STATE_BITS).astype(np.int8)
    is_new_doc = (doc_ids != np.roll(doc_ids, 1)) | (group_ids != np.roll(group_ids, 1))
    earlier_counts = (
        np.maximum.accumulate(is_new_doc * np.arange(len(marks)))
        - group_starts[group_ids]
    )
    group_states = np.maximum.reduceat(
        np.where(earlier_counts > 0, states, DEEP), group_starts
    )
    is_common = counts > _RARE_OCCURRENCES
    doc_hashes = mix64(doc_ids.view(np.uint64))
    families = np.where(
        is_common,
        np.minimum.reduceat(doc_hashes, group_starts),
        np.add.reduceat(doc_hashes, group_starts),
    )

    unresolved = np.flatnonzero(group_states[group_ids] > DEEP)
    group_ids = group_ids[unresolved]
    sizes = earlier_counts[unresolved] * (
        ~is_common[group_ids] & (states[unresolved] > DEEP)
    )
    earlier = index_ranges(group_starts[group_ids], sizes)
    return pa.table(
        {
            "doc_id": doc_ids[unresolved],
            "content": marks["content"][unresolved],
            "start": starts[unresolved],
            "state": states[unresolved],
            "seed": marks["hash"][unresolved].view(np.int32),
            "family": families[group_ids].astype(np.int32),
            "common": is_common[group_ids],
            "wanted": group_states[group_ids] == UNCUT,
            "earlier": to_list_array(
                to_struct_array(
                    source_id=doc_ids[earlier], source_start=starts[earlier]
                ),
                sizes,
            ),
        }
    )


def _keys(chunk: pa.RecordBatch, counts: np.ndarray) -> list[np.ndarray]:
    return [np.repeat(chunk[name].to_numpy(), counts) for name in ("doc_id", "content")]


def _group_repeated_records(
    records: np.ndarray, field: str, *tiebreakers: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return possible duplicates on `field`, sorted by it, id and `tiebreakers`, with each group's offset and size."""
    high_bits = records[field].astype(np.uint64) >> (8 * records[field].itemsize - 32)
    packed = np.sort((high_bits << 32) + np.arange(len(records), dtype=np.uint64))
    matches_next = np.diff(packed >> 32) == 0
    records = records.take(
        packed[np.append(matches_next, False) | np.append(False, matches_next)].astype(
            np.uint32
        )
    )
    sort_keys = pa.table(
        {name: records[name].copy() for name in (field, "doc_id", *tiebreakers)}
    )
    records = records.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).cast("int64")
    )
    return (
        records,
        *np.unique(records[field], return_index=True, return_counts=True)[1:],
    )


def _chain_kernel(
    starts: pa.Array, source_starts: pa.Array, search: PassageSearch, shortest: int
) -> pa.Array:
    def find_long_chains(seeds: zip) -> list[list[Run]]:
        chains = build_chains(
            merge_seeds(seeds, search.seed_words, search.max_step), search.gap_cost
        )
        return [
            runs
            for runs in chains
            if runs[-1].start + runs[-1].length - runs[0].start >= shortest
        ]

    run_type = pa.struct([(name, pa.int32()) for name in Run._fields])
    return pa.array(
        [find_long_chains(seeds) for seeds in _zip_lists(starts, source_starts)],
        pa.list_(pa.list_(run_type)),
    )


def _alignment_kernel(
    *columns: pa.Array, search: PassageSearch, reseed: bool
) -> pa.Array:
    def align_chain(
        text: bytes, start: int, source: bytes, source_start: int, runs: list[dict]
    ) -> list[tuple]:
        chain = [
            Run(run["start"] - start, run["source_start"] - source_start, run["length"])
            for run in runs
        ]
        words = [np.frombuffer(hashes, "<u4").tolist() for hashes in (text, source)]
        anchor_chains = _reseed_chains(*words, chain, search) if reseed else [chain]
        return [
            (
                start + alignment.start,
                start + alignment.end,
                source_start + alignment.source_start,
                alignment.similarity,
            )
            for anchors in anchor_chains
            for alignment in align(*words, anchors, search.min_similarity)
            if alignment.end - alignment.start >= search.min_words
        ]

    passage_type = pa.struct(
        {
            **dict.fromkeys(("start", "end", "source_start"), pa.int32()),
            "similarity": pa.float64(),
        }
    )
    *columns, cuts = (
        columns if reseed else (*columns, pa.nulls(len(columns[0]), _CUTS_TYPE))
    )
    texts, starts, sources, *_ = columns
    candidate_mask = may_align(
        texts, sources, starts, cuts, search.min_words, search.min_similarity
    )
    aligned = map(
        align_chain, *(column.filter(candidate_mask).to_pylist() for column in columns)
    )
    return pa.array(
        [
            next(aligned) if is_candidate else []
            for is_candidate in candidate_mask.to_pylist()
        ],
        pa.list_(passage_type),
    )


def _reseed_chains(
    text: list[int], source: list[int], chain: list[Run], search: PassageSearch
) -> list[list[Run]]:
    seeds = list(find_seeds_near_chain(text, source, chain, search.seed_words))
    if (
        not seeds
        or seeds[-1][0] + search.seed_words - seeds[0][0] < search.min_chain_words
    ):
        return []
    return list(
        build_chains(
            merge_seeds(seeds, search.seed_words, search.max_step), search.gap_cost
        )
    )


def _uncut_windows(
    words: pa.Array,
    offsets: pa.Array,
    cut_starts: pa.Array,
    cut_ends: pa.Array,
    size: int,
) -> pa.Array:
    """Return the windows of `size` words in each range that are not fully contained in a single cut."""
    counts = lengths(words) // 4
    offsets = offsets.to_numpy()
    hashes = window_hashes(
        np.frombuffer(b"".join(words.to_pylist()), "<u4").astype(np.uint64), size
    )
    starts = []
    for count, offset, cuts in zip(counts, offsets, _zip_lists(cut_starts, cut_ends)):
        is_uncut = np.ones(max(count - size + 1, 0), bool)
        for start, end in cuts:
            is_uncut[max(start - offset, 0) : max(end - size + 1 - offset, 0)] = False
        starts.append(np.flatnonzero(is_uncut))
    sizes, starts = np.array(
        [len(row_starts) for row_starts in starts]
    ), np.concatenate(starts)
    seeds = hashes[starts + np.repeat(np.cumsum(counts) - counts, sizes)].view(np.int64)
    return to_list_array(
        to_struct_array(
            seed=seeds, start=(starts + np.repeat(offsets, sizes)).astype(np.int32)
        ),
        sizes,
    )


def _remove_word_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_passages(text: bytes, passages: zip) -> tuple[bytes, int]:
        """Remove words with their leading whitespace, and with their trailing whitespace at the start of a text."""
        byte_values = np.frombuffer(text + b" ", np.uint8)
        is_whitespace = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        word_ends = np.append(
            0, np.flatnonzero(is_whitespace[1:] > is_whitespace[:-1]) + 1
        )
        keep_mask = np.ones(len(word_ends) - 1, bool)
        for start, end in passages:
            keep_mask[start:end] = False
        word_ends[-1] = len(text)
        ranges = np.flatnonzero(
            np.diff(keep_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining = b"".join(text[start:end] for start, end in word_ends[ranges])
        return remaining if keep_mask[0] else remaining.lstrip(), int(
            len(keep_mask) - keep_mask.sum()
        )

    rows = zip(texts.cast(pa.binary()).to_pylist(), _zip_lists(starts, ends))
    results = [
        None if text is None else remove_passages(text, passages)
        for text, passages in rows
    ]
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed_words": pa.int64()})
    )


def _zip_lists(firsts: pa.Array, seconds: pa.Array) -> list[zip]:
    """Zip the elements of two list columns row by row, treating null lists as empty."""
    rows = (
        _split_by_counts(column.flatten().to_numpy(), lengths(column))
        for column in (firsts, seconds)
    )
    return [zip(first.tolist(), second.tolist()) for first, second in zip(*rows)]


def _split_by_counts(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(counts)[:-1])
