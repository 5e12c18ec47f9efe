"""How the occurrences of seeds travel through their buckets. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventweir.llm.passages import dedup_passages
from eventweir.llm.seed_buckets import pack_records, unpack_records
from tests.llm.corpus import make_documents_df, sort_rows
from tests.llm.test_passages import make_numbered_words, corrupt_passage
from tests.llm.test_seed_shuffles import RECORD_DTYPE, capture_row_counts


def test_packing_omits_all_zero_byte_planes():
    chunks = [[(7, 10**12), (300, 10**12 + 5)], [(0, -3)], [(2**32 - 1, 0), (1, 2**40)]]
    packed = pa.Table.from_batches(
        pack_records(np.zeros(len(chunk), int), np.array(chunk, RECORD_DTYPE))
        for chunk in chunks
    )
    assert list(map(len, packed["planes"].to_pylist())) == [2 * 3, 1, 2 * 5]
    assert sorted(unpack_records(packed, RECORD_DTYPE).tolist()) == sorted(
        record for chunk in chunks for record in chunk
    )


def test_shuffles_kmers_in_batches_and_keeps_texts_with_same_id_separate(
    spark, monkeypatch
):
    batch_sizes = capture_row_counts(monkeypatch, "earlier")
    first_passage = make_numbered_words("p", 65)
    second_passage = make_numbered_words("q", 65)
    rows = [
        (1, first_passage + second_passage),
        (2, ["one", *corrupt_passage(first_passage, range(5, 60, 6))]),
        (2, ["two", *corrupt_passage(second_passage, range(5, 60, 6))]),
    ]
    deduplicated_df = dedup_passages(
        make_documents_df(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    )
    expected = [(1, " ".join(first_passage + second_passage)), (2, "one"), (2, "two")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected
    assert len(batch_sizes) == 2
