"""Chat formatting with round-trip validation: rendered text must parse back to the original turns.

The grammar is `(START role "\\n" text END "\\n")*`. Within a role or text, `&#N;` encodes code point N, but only for
an ampersand, a newline or the first character of a marker. Each turn is first rendered unescaped, with stricter
escaping applied only if the round trip fails, so ordinary text reaches the model unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventweir.errors import EventweirError
from eventweir.llm.batches import chunked_udf, iter_chunks, map_batches
from eventweir.llm.documents import text_or_empty
from eventweir.operators.bloom import BloomFilter
from eventweir.sources.files import materialize_with_count

TURNS_PER_PART = 1024
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DIGEST = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 1000


class AmbiguousTemplate(EventweirError):
    """Raised when the template's markers conflict with the grammar, so no escaping makes a conversation round-trip."""


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the role whose text contributes to the training loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_role: str = "assistant"

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return text that parses back to `turns`, along with its loss mask spans as code point offsets."""
        rendered, loss_spans, position = [], [], 0
        for turn in turns:
            escaped = next(
                (
                    variant
                    for variant in self._spellings(turn)
                    if self.parse(self._framed(variant)) == [turn]
                ),
                turn,
            )
            if turn.role == self.loss_role:
                start = position + len(self.start) + len(escaped.role) + 1
                loss_spans.append((start, start + len(escaped.text)))
            rendered.append(self._framed(escaped))
            position += len(rendered[-1])
        text = "".join(rendered)
        if self.parse(text) != list(turns):
            raise AmbiguousTemplate(
                f"the markers {self.start!r} and {self.end!r} cannot frame every turn"
            )
        return text, loss_spans

    def parse(self, text: str) -> list[Turn] | None:
        """Parse rendered text into turns, or return None if it does not match the grammar."""
        prefix, *tokens = self._markers.split(text)
        if prefix or len(tokens) % 4:
            return None
        turns = []
        for start_marker, body, end_marker, separator in zip(
            *(tokens[offset::4] for offset in range(4))
        ):
            role, newline, content = body.partition("\n")
            if (start_marker, newline, end_marker, separator) != (
                self.start,
                "\n",
                self.end,
                "\n",
            ):
                return None
            turns.append(Turn(self.unescape(role), self.unescape(content)))
        return turns

    def unescape(self, text: str) -> str:
        return self._references.sub(lambda match: chr(int(match[1])), text)

    def _spellings(self, turn: Turn) -> Iterator[Turn]:
        """Yield the turn unescaped, then escaping full control sequences, then any character that could start one."""
        yield turn
        first_char_pattern = "|".join(map(re.escape, ("&", self.start[0], self.end[0])))
        for pattern in (
            f"{self._markers.pattern}|{self._references.pattern}",
            first_char_pattern,
        ):
            yield Turn(_escape(turn.role, f"\n|{pattern}"), _escape(turn.text, pattern))

    def _framed(self, turn: Turn) -> str:
        return f"{self.start}{turn.role}\n{turn.text}{self.end}\n"

    @cached_property
    def _markers(self) -> re.Pattern:
        longest_first = sorted((self.start, self.end), key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    @cached_property
    def _references(self) -> re.Pattern:
        code_points = (
            str(ord(character)) for character in ("&", "\n", self.start[0], self.end[0])
        )
        return re.compile(f"&#({'|'.join(code_points)});")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    A conversation with turns numbered from 0 and below `turns_per_part` produces one row. Longer conversations are
    split into parts and rendered by separate tasks. Concatenate them in `part` order to get the full text.

    Null roles and texts become empty strings, and null turn numbers become 0. Ties on turn number are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Empty
    input returns no rows. Other columns are ignored.
    """

    def render_batch(conversations: pa.Array) -> pa.Array:
        parts = (
            [Turn(row["role"], row["text"]) for row in rows]
            for rows in conversations.to_pylist()
        )
        rendered = list(map(template.render, parts))
        return pa.array(
            rendered, pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN)})
        )

    normalized_df = _normalize_turns(turns_df).withColumn(
        "span", F.floor(F.col("turn") / turns_per_part)
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts = normalized_df.withColumn(
        "overflow", F.floor(row_index / turns_per_part)
    ).groupBy("conv_id", "span", "overflow")
    parts_df = parts.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    rendered = chunked_udf(
        render_batch, "text string, loss_spans array<struct<start long, end long>>"
    )("turns")
    return parts_df.select(
        "conv_id",
        F.struct("span", "overflow").alias("part"),
        F.inline(F.array(rendered)),
    )


def conversation_digests(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row of counts and checksums per conversation, using only the formatted output a trainer would see.

    `n_turns` and `turns_sha256` cover the parsed turns, each serialized as role, newline, text, newline. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans, and `formatted_chars` counts all rendered text.
    Hashing is sequential, so the parts of a long conversation are reshuffled to stream through a single task. Only
    long conversations need this extra shuffle.
    """
    normalized_df = _normalize_turns(turns_df)
    is_long = F.expr(
        f"min(turn) < 0 OR max(turn) >= {turns_per_part} OR count(*) > {turns_per_part} AS is_long"
    )
    long_conversations = materialize_with_count(
        normalized_df.groupBy("conv_id").agg(is_long).where("is_long")
    )
    bloom_filter = BloomFilter(
        long_conversations.rows, ["conv_id"], long_conversations.count
    )
    single_part_df = format_conversations(
        bloom_filter.impossible(normalized_df), template, turns_per_part
    )
    multi_part_df = format_conversations(
        bloom_filter.possible(normalized_df), template, turns_per_part
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for chunk in iter_chunks(batch, "text")
            for part in chunk.to_pylist()
        )
        digests = (
            _compute_digest(conv_id, group, template)
            for conv_id, group in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), _DIGEST)

    sorted_parts_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = from_arrow_schema(_DIGEST)
    return map_batches(single_part_df, compute_digests, schema).union(
        map_batches(sorted_parts_df, compute_digests, schema)
    )


def _compute_digest(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in template.parse(part["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )


def _escape(text: str, pattern: str) -> str:
    """Replace the first character of each `pattern` match in `text` with a numeric character reference."""
    return re.sub(f"(?s)(?={pattern}).", lambda match: f"&#{ord(match[0])};", text)
