"""Encoding, packing and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelspark.llm import bpe, packing, token_files
from funnelspark.llm.tokens import VOCABULARY_FILE, WordTable, encode_texts, vocabulary_json

r = random.Random(5)
# Made-up texts: words, letter soup, symbols, special tokens and other scripts.
TEXTS = ["", " \n\t", "The cat's hat, isn't it?", "a" * 300, "ab" * 50, "it's 'tis 'twas don't", "x<|endoftext|>y <|ENDOFTEXT|>",
         "Straße ÀÉÎ é Σίσυφος ΟΔΟΣ", "日本語 текст ½ ²³", "a b c\x1cd", "&&&word$$$ 3.14,15", "…, — “quoted”",
         *("".join(r.choice("aabbeett hhsn ,.'!?019-éß\n") for _ in range(r.randint(1, 200))) for _ in range(300))]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="module")
def expected(library) -> list[list[int]]:
    return [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


def _numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_texts_encode_as_the_library_does(expected):
    assert [_numbers(i) for i in encode_texts(vocabulary_json(), [t.encode() for t in TEXTS])] == expected


def test_numpy_merges_encode_and_decode_as_the_library_does(library, expected):
    found = list(bpe.encode_and_decode(vocabulary_json(), [t.encode() for t in TEXTS]))
    assert [_numbers(i) for i, _ in found] == expected
    assert [d.decode() for _, d in found] == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_encoded_documents_of_odd_rows(spark, documents):
    rows = bpe.encoded_documents(spark, documents([(1, None), (1, ""), (None, "the cat"), (2, "the cat")])).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in rows) == [
        (0, 2, "the</w> cat</w>"), (1, 0, ""), (1, 0, ""), (2, 2, "the</w> cat</w>")]
    assert bpe.encoded_documents(spark, documents([])).count() == 0


def _filled(counts: np.ndarray, capacity: int) -> tuple[int, np.ndarray]:
    plan = packing.plan_fillings(counts, capacity)
    used = np.zeros(capacity + 1, int)
    for f in plan:
        assert f.copies > 0 and sum(f.lengths) <= capacity
        np.add.at(used, list(f.lengths), f.copies)
    return sum(f.copies for f in plan), used


def _first_fit(counts: np.ndarray, capacity: int) -> int:
    gaps: list[int] = []
    for length in range(capacity, 0, -1):
        for _ in range(counts[length]):
            at = next((i for i, g in enumerate(gaps) if g >= length), None)
            if at is None:
                gaps.append(capacity)
                at = -1
            gaps[at] -= length
    return len(gaps)


def test_plan_uses_every_piece_once_and_no_more_sequences_than_first_fit():
    random_state = np.random.default_rng(1)
    for capacity, most in ((7, 40), (50, 40), (60, 8), (100, 3)):
        counts = random_state.integers(0, most, capacity + 1)
        counts[0] = 0
        n, used = _filled(counts, capacity)
        assert (used == counts).all()
        assert n <= _first_fit(counts, capacity)


def test_two_pieces_replace_the_shortest():
    # Greedy filling gives 6 + 3 and wastes one; 6 + 2 + 2 fills the sequence.
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert sorted(packing.plan_fillings(counts, 10)[0].lengths) == [2, 2, 6]


def test_packed_documents_fill_sequences_without_gaps(spark, documents, library):
    texts = {i: " ".join(["cat dog"] * r.randint(0, 40)) for i in range(60)} | {60: None, 61: "cat " * 333}
    rows = packing.pack_documents(spark, documents([*texts.items(), (None, "cat"), (5, texts[5])]), capacity=64).collect()
    places: dict[int, list] = {}
    for x in rows:
        assert x.length == len(x.ids) // 4 <= 64
        places.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for taken in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(taken)])]
        assert [o for o, _ in sorted(taken)] == ends[:-1] and ends[-1] <= 64
    long = sorted((x.piece, x.start, x.ids) for x in rows if x.doc_id == 61)
    assert [s for _, s, _ in long] == [64 * p for p, *_ in long]
    assert _numbers(b"".join(i for *_, i in long)) == [*library.encode(texts[61], add_special_tokens=False).ids, 0]
    assert [_numbers(x.ids) for x in rows if x.doc_id == 60] == [[0]]
    whole = packing.sequences(packing.pack_documents(spark, documents([(1, "cat"), (2, "dog")]), capacity=64)).collect()
    assert len(whole) == 1 and sorted(whole[0].doc_ids) == [1, 2] and len(whole[0].ids) == 16
    assert packing.pack_documents(spark, documents([])).count() == 0


def test_planes_round_trip():
    ids = np.random.default_rng(2).integers(0, 2**32, 1000, np.uint32).astype("<u4").tobytes()
    assert token_files.join_planes(token_files.split_planes(ids)) == ids


def test_token_files_return_every_document(spark, documents, library, monkeypatch):
    texts = {i: " ".join(["The cat"] * (i % 7 * 300)) for i in range(40)} | {40: None}
    docs = documents([*reversed(texts.items()), (7, "again")], parts=5)
    folder = token_files.write_token_files(spark, docs)
    rows = sorted(map(tuple, token_files.read_token_files(spark, folder).collect()), key=lambda x: x[1])
    assert [x[0] for x in rows] == sorted([*texts, 7])
    at = 0
    for doc_id, start, n, crc in rows:
        assert start == at
        at += n
        if doc_id != 7:
            ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
            assert (n, crc) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert token_files.read_token_files(spark, token_files.write_token_files(spark, documents([]))).count() == 0


def test_one_document_is_read_across_blocks(tmp_path):
    import pyarrow as pa

    path = str(tmp_path / "some.tokens")
    ids = [np.arange(n, dtype="<u4") * 77 for n in (3, 0, 25, 11)]
    with pa.OSFile(path, "wb") as out:
        writer = token_files.TokenFileWriter(out, block_ids=8)
        for i, x in enumerate(ids):
            writer.add(i, x.tobytes())
        writer.close()
    with pa.OSFile(path) as f:
        file = token_files.TokenFile(f)
        assert [file.ids(i).tolist() for i in (3, 1, 2, 0)] == [ids[i].tolist() for i in (3, 1, 2, 0)]
        assert file.n_ids == 39
    with open(path, "rb") as f:
        cut = f.read()[:-5]
    with pytest.raises(ValueError, match="not a token file"):
        token_files.TokenFile(pa.BufferReader(cut))


def test_every_character_encodes_as_the_library_does(library):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(points[i:i + 2000]) for i in range(0, len(points), 2000)]
    # Capitals and small letters with every combining mark, as some make up one letter.
    texts += [" ".join(f"{chr(letter)}{mark}x" for letter in (*range(65, 91), *range(97, 123))) for mark in map(chr, range(0x300, 0x370))]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    raw = [t.encode() for t in texts]
    assert [_numbers(i) for i in encode_texts(vocabulary_json(), raw)] == want
    assert [_numbers(i) for i, _ in bpe.encode_and_decode(vocabulary_json(), raw)] == want


def test_words_that_share_a_slot_keep_their_own_ids():
    words = [w.encode() for w in ("tree", "house", "été", "!?", "a", "sixteen-letters.", "tree", "zebra")] * 3
    asked = []

    def spelt(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        asked.extend(new)
        return np.frombuffer(b"".join(new), np.uint8).astype("<u4"), np.array([len(w) for w in new])

    text, size = b"".join(words) + b" " * 16, np.array([len(w) for w in words])
    for slots in (2, 1 << 12):
        table, begin = WordTable(spelt, 255, slots), np.cumsum(size) - size
        for _ in range(2):
            asked.clear()
            ids, counts = table.find(text, begin, size)
            assert (ids.astype(np.uint8).tobytes(), counts.tolist()) == (b"".join(words), size.tolist())
    assert not asked  # a large table knows all words the second time


def test_texts_with_all_kinds_of_parts_encode_as_the_library_does(library):
    # Made-up texts of letters, symbols, marks and other scripts in any order.
    pieces = ["a", "Z", "É", "ß", "×", "'s", "'", " ", "\n", "!", "12", "\0", "\u030c", "J", "\u0416", "\u4e2d", "<|endoftext|>",
              "\u0085", "internationalisation"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces[:n], k=draw.randrange(30))) for n in (12, 15, len(pieces)) for _ in range(500)]
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [_numbers(i) for i in encode_texts(vocabulary_json(), [t.encode() for t in texts])] == want
