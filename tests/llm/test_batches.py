"""Python tasks take record batches in small parts and lose no row."""

from __future__ import annotations

import pyarrow as pa

from funnelspark.llm import quality
from funnelspark.llm.batches import in_parts


def test_parts_hold_all_rows_in_order():
    batches = [pa.record_batch({"n": list(range(a, b))}) for a, b in ((0, 7), (7, 7), (7, 10))]
    parts = [p["n"].to_pylist() for p in in_parts(batches, 3)]
    assert parts == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def test_texts_to_score_are_made_one_part_at_a_time():
    texts = quality._bytes(pa.record_batch({"text": ["é", None, ""] * 300}))
    assert iter(texts) is texts and list(texts) == ["é".encode(), b"", b""] * 300
