"""Helpers for reading documents, building document keys and joining findings back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.operators.bloom import BloomFilter
from eventweir.sources.files import materialize_with_count


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table_name}.parquet")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key(*extra_cols: Column) -> Column:
    """Build a `key` struct of the id and a hash of the text and `extra_cols`, to disambiguate duplicate or null ids."""
    content_hash = F.xxhash64(
        text_or_empty(),
        *(expr for column in extra_cols for expr in (column.isNull(), column)),
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("key")


def join_findings(docs_df: DataFrame, findings_df: DataFrame, key: Column) -> DataFrame:
    """Left-join documents to their findings, nesting the document columns in a `row` struct.

    `findings_df` must have at most one row per `key`. Most documents have no findings, so a Bloom filter avoids
    shuffling their text. Nesting the document columns prevents column name collisions.
    """
    findings = materialize_with_count(findings_df)
    bloom_filter = BloomFilter(findings.rows, ["key"], findings.count)
    keyed_df = docs_df.select(key, F.struct("*").alias("row"))
    joined_df = bloom_filter.possible(keyed_df).join(findings.rows, "key", "left")
    return joined_df.unionByName(
        bloom_filter.impossible(keyed_df), allowMissingColumns=True
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for the ids in `ids_df`. A Bloom filter drops most other rows before the shuffle."""
    distinct_ids = materialize_with_count(
        ids_df.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    )
    candidates_df = BloomFilter(
        distinct_ids.rows, ["doc_id"], distinct_ids.count
    ).possible(select_id_and_text(docs_df))
    return candidates_df.join(distinct_ids.rows, "doc_id", "left_semi")
