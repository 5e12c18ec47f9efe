"""Synthetic documents for tests. None of this text is real."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.session import create_local_df

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "words",
    "seed",
    "start",
    "root",
    "slice",
    "length",
    "verdict",
    "_block",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no long word n-grams."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tü", "va", "ze"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two  WORDS\n"),
    (
        6,
        "nb sp em \x1c\x85 ÉCOLE İ ΟΔΟΣ é ́a 😀😀 \x00 ▁mark <|endoftext|> it's 日本語",
    ),
    (7, "a b c a b c\nsame line\n\n \nsame line\nsame line\r\n#1 & <b> $5 | 7% *"),
    (8, generate_text(8, 200_000)),
    (9, generate_text(9, 120)),
    (9, generate_text(9, 120)),
    (9, generate_text(90, 80)),
    (10, generate_text(9, 120)),
    (None, generate_text(11, 70)),
    (None, None),
    (-(2**63), "x" * 5_000),
    (2**63 - 1, "echo " * 300),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, with extra columns to test for name collisions."""
    df = create_local_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id long, text string",
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit("k"), F.lit(1))
    }
    return df.withColumns(extra_columns).repartition(num_partitions)


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_sql(
    statement: str, data_dir: Path, *tables: str
) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
