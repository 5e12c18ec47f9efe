"""Queries that run each operator on a full table with production settings, given a session and a data directory.

`documents` has `doc_id`, `text`, `lang`, `source` and `n_chars`. `labels` has `quality` and `toxic` (0 or 1) for
a subset of `doc_id` values. `embeddings` has `vec_id` and `embedding`. Tokenizers are loaded from `tokenizer_dir`.
Output is written to `output_dir`, which defaults to a new subdirectory of the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.llm.documents import (
    select_id_and_text,
    read_table,
    text_or_empty,
    filter_by_ids,
)
from eventweir.llm.neighbours import ForestIndex
from eventweir.llm.packing import pack_documents
from eventweir.llm.passages import dedup_passages
from eventweir.llm.piece_sampling import PieceModel, decode, encode_sampled
from eventweir.llm.quality_classifier import QualityClassifier, Site
from eventweir.llm.quality_rules import score_documents
from eventweir.llm.records import read_records, write_records
from eventweir.llm.sharding import write_shards
from eventweir.llm.simhash import near_duplicate_groups
from eventweir.llm.tokens import DocumentEncoder, tokenizer_file
from eventweir.sources.files import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
_RECORD_END_ID, _SEQUENCE_END_ID = 2, 1
_BYTES_PER_ID = 4


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text statistics, likelihood ratio and pass/fail result for each document."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, trusted_documents(docs, read_table(spark, data_dir, "labels"))
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary records, read them back, and return each record's position, size and checksum."""
    path = output_dir or new_scratch_dir(spark, "records")
    encoder = DocumentEncoder(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), _RECORD_END_ID
    )
    records = read_records(
        write_records(read_table(spark, data_dir, "documents"), path, encoder), path
    )
    return records.select(
        "doc_id",
        "start",
        _id_count().alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        "record",
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `quality` and `civil` probabilities and the pass/fail result for each document."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_classifier(docs, read_table(spark, data_dir, "labels")).classify(
        docs, document_site()
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each row whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ForestIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages duplicated from earlier documents, their source ids and the deduplicated text."""
    deduplicated = dedup_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn(
        "source_doc_ids", F.sort_array(F.array_distinct("passages.source_id"))
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each segment's position and checksum."""
    return pack(
        read_table(spark, data_dir, "documents"), tokenizer_dir, output_dir
    ).drop("ids")


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample a segmentation of each document and report whether it round-trips. Null text is treated as empty."""
    model = PieceModel(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded = encode_sampled(
        select_id_and_text(read_table(spark, data_dir, "documents")), model, seed
    )
    lossless = decode(F.col("ids"), model) == F.col("text")
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        lossless.alias("lossless"),
    )


def hilbert_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Write shards of equal row count, clustered by source, language and length, and read back each row's location."""
    docs = read_table(spark, data_dir, "documents")
    path = output_dir or new_scratch_dir(spark, "shards")
    text_bytes = text_or_empty().cast("binary")
    return write_shards(docs, path, ["source", "lang", "n_chars"], shards).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the target corpus for the quality rules: documents labelled high quality and not labelled toxic."""
    return filter_by_ids(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on two criteria: `quality` and `civil` (non-toxic)."""
    training_labels = labels.selectExpr("doc_id", "quality", "1 - toxic AS civil")
    return QualityClassifier.fit(docs, training_labels, ["quality", "civil"])


def document_site() -> Site:
    """Use `source` as the host and `lang` as the path, since documents have no URL."""
    return Site(host=F.col("source"), path=F.col("lang"))


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into training sequences with a checksum of `ids`. Each segment fills its sequence from offset 0."""
    encoder = DocumentEncoder(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), _SEQUENCE_END_ID
    )
    return pack_documents(
        docs, output_dir or new_scratch_dir(docs.sparkSession, "sequences"), encoder
    ).select(
        "doc_id",
        "start",
        _id_count().alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def _id_count() -> Column:
    return F.expr(f"octet_length(ids) div {_BYTES_PER_ID}")
