"""Token ids of whole texts, encoded through the tokenizers library word by word.

The vocabulary's split rule drops white space, never joins text across it and
always cuts between a letter and an ASCII symbol, so a text's ids are the ids of
such parts in order. Each worker process keeps the ids of parts it has met,
which leaves only new parts to the library. Short words and symbols, nearly all
of a text in Latin letters, are cut out and looked up with numpy for many texts
at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "word_bpe_49k.json"
# Parts kept by a worker process: about 100 MB. A full store starts afresh.
KEPT_PARTS = 400_000
LONGEST_KEPT = 64
# Bytes of text whose parts a worker holds at once.
SPLIT_TOGETHER = 2_000_000

# Lower-case ASCII letters and the letters of Latin-1 in UTF-8.
WORD = rb"(?:[a-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
# A word or ASCII symbols, where what follows cannot change how they are cut;
# else all up to the next white space.
PART = re.compile(WORD + rb"(?![\x80-\xff])|[^a-z\s\x80-\xff]++(?=\s|\Z|(?<!')[a-z])|\S+")
ONE_WORD = re.compile(WORD)
# A capital and a combining mark can make up one letter only in the other case, like J and a caron.
MARKED_CAPITAL = re.compile(rb"[A-Z][\xcc\xcd]")

WHITE, LETTER, SYMBOL, OTHER = range(4)
# What each byte of a lower-case text is. Letters of Latin-1 are told by both their bytes.
KINDS = bytes(WHITE if c in b" \t\n\r\f\v" else LETTER if chr(c) in "abcdefghijklmnopqrstuvwxyz"
              else OTHER if c in b"\0'" or c > 127 else SYMBOL for c in range(256))
LATIN_SECOND = np.array([re.fullmatch(WORD, bytes([0xC3, c])) is not None for c in range(256)])
# All bytes but those that begin a character beyond Latin-1.
LATIN_BYTES = bytes(range(0xC4))
# A word of so many bytes has at most as many ids.
TABLE_BYTES = 16
TABLE_SLOTS = 1 << 21
# Keeps the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def split_parts(text: bytes) -> list[bytes]:
    """Parts of a UTF-8 text that encode on their own, ASCII letters in lower case.

    A text that may name a special token or has a capital with a combining mark is
    only cut at white space.
    """
    marked = (b"\xcc" in text or b"\xcd" in text) and MARKED_CAPITAL.search(text)
    return text.split() if marked or b"<|" in text else PART.findall(text.lower())


def vocabulary_json(path: str | None = None) -> str:
    """The vocabulary file's content; ``path`` defaults to the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


class PartStore:
    """Maps the parts of UTF-8 texts to values made in batches."""

    def __init__(self, make: Callable[[list[bytes]], Iterable], kept: int = KEPT_PARTS):
        self.make, self.kept, self.known = make, kept, {}

    def parts(self, texts: Iterable[bytes | None]) -> Iterator[list]:
        """For each text the values of its parts, in order; None has no parts."""
        held, size = [], 0
        for t in texts:
            held.append(t or b"")
            size += len(held[-1])
            if size >= SPLIT_TOGETHER:
                yield from self._values(held)
                held, size = [], 0
        yield from self._values(held)

    def _values(self, texts: list[bytes]) -> Iterator[list]:
        split = [split_parts(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.kept:
            self.known = {}
            new = set().union(*split)
        fresh = list(new)
        self.known.update(zip(fresh, self.make(fresh)))
        value = self.known.__getitem__
        for parts in split:
            yield list(map(value, parts))
        for p in fresh:
            if len(p) > LONGEST_KEPT:
                del self.known[p]


class WordTable:
    """The ids of words of up to 16 bytes, looked up for many words at once.

    A word's bytes are its key and their hash names its slot. A word whose slot is
    taken replaces the one there, so the table never grows: about 100 MB.
    """

    def __init__(self, make: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], largest_id: int,
                 slots: int = TABLE_SLOTS):
        self.make, self.shift = make, np.uint64(65 - slots.bit_length())
        self.low, self.high = np.zeros(slots, np.uint64), np.zeros(slots, np.uint64)
        self.ids = np.zeros((slots, TABLE_BYTES), np.min_scalar_type(largest_id))
        self.counts = np.zeros(slots, np.uint8)

    def find(self, text: bytes, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words that begin there, in a row, and how many each word has.

        ``text`` goes on for 16 bytes or more after the last word begins.
        """
        eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        low = eight[begin] & FIRST_BYTES[np.minimum(size, 8)]
        high = eight[begin + 8] & FIRST_BYTES[np.maximum(size, 8) - 8]
        mixed = (low ^ (high * FACTORS[1])) * FACTORS[0]
        slot = (((mixed ^ (mixed >> np.uint64(32))) * FACTORS[1]) >> self.shift).astype(np.int64)
        ids, counts = self.ids[slot], self.counts[slot]
        new = np.flatnonzero((self.low[slot] != low) | (self.high[slot] != high))
        if len(new):
            words = [text[a:a + n] for a, n in zip(begin[new].tolist(), size[new].tolist())]
            distinct = list(set(words))
            made, n = self.make(distinct)
            rows = np.zeros((len(n), TABLE_BYTES), self.ids.dtype)
            rows[np.arange(TABLE_BYTES) < n[:, None]] = made
            which = np.fromiter(map(dict(zip(distinct, range(len(n)))).__getitem__, words), np.int64, len(words))
            ids[new], counts[new] = rows[which], n[which]
            taken, one = np.unique(slot[new], return_index=True)
            one = new[one]
            self.low[taken], self.high[taken] = low[one], high[one]
            self.ids[taken], self.counts[taken] = ids[one], counts[one]
        return ids[np.arange(TABLE_BYTES) < counts[:, None]].astype("<u4"), counts.astype(np.int64)


def latin_parts(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the parts of a lower-case text begin, their sizes, and whether each is a word or a run of symbols.

    Anything else, such as text with an apostrophe, is one part up to the next white space.
    """
    letters, kind = np.frombuffer(text, np.uint8), np.frombuffer(bytearray(text.translate(KINDS)), np.uint8)
    lead = np.flatnonzero(letters[:-1] == 0xC3)
    lead = lead[LATIN_SECOND[letters[lead + 1]]]
    kind[lead] = kind[lead + 1] = LETTER
    begin = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
    kind = kind[begin]
    white = kind == WHITE
    stretch = np.cumsum(white)
    mixed = np.zeros(len(begin) + 1, bool)
    mixed[stretch[kind == OTHER]] = True
    mixed = mixed[stretch]
    kept = white | ~mixed | np.r_[True, white[:-1]]
    begin, white, mixed = begin[kept], white[kept], mixed[kept]
    size = np.diff(np.r_[begin, len(text)])
    return begin[~white], size[~white], ~mixed[~white]


class TextEncoder:
    """Token ids of UTF-8 texts, by a table of words and, for all else, a store of parts."""

    def __init__(self, make: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], largest_id: int):
        def separate(parts: list[bytes]) -> Iterator[bytes]:
            ids, counts = make(parts)
            data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            return (data[a:b] for a, b in zip([0, *ends], ends))

        self.words, self.rest = WordTable(make, largest_id), PartStore(separate, KEPT_PARTS // 4)

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        held, size = [], 0
        for t in texts:
            held.append(t or b"")
            size += len(held[-1])
            if size >= SPLIT_TOGETHER:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[bytes]) -> Iterator[bytes]:
        apart = [i for i, t in enumerate(texts) if _goes_apart(t)]
        found = dict(zip(apart, self._by_parts(texts[i] for i in apart)))
        latin = [b"" if i in found else t for i, t in enumerate(texts)]
        text = b" ".join([*latin, b" " * TABLE_BYTES]).lower()
        begin, size, is_word = latin_parts(text)
        is_word &= size <= TABLE_BYTES
        ids, counts = self.words.find(text, begin[is_word], size[is_word])
        if not is_word.all():
            others = list(self._by_parts(text[a:a + n] for a, n in zip(begin[~is_word].tolist(), size[~is_word].tolist())))
            of_words, counts = counts, np.zeros(len(begin), np.int64)
            counts[is_word], counts[~is_word] = of_words, [len(o) // 4 for o in others]
            ids = _in_turn(is_word, counts, ids, np.frombuffer(b"".join(others), "<u4"))
        text_ends = np.cumsum([len(t) + 1 for t in latin])
        ends = (4 * np.r_[0, np.cumsum(counts)][np.searchsorted(begin, text_ends)]).tolist()
        data = ids.tobytes()
        for i, (a, b) in enumerate(zip([0, *ends], ends)):
            yield found[i] if i in found else data[a:b]

    def _by_parts(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        return map(b"".join, self.rest.parts(texts))


def _in_turn(is_word: np.ndarray, counts: np.ndarray, words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids of words and of other parts in the order of the parts, which have ``counts`` ids each."""
    of_word = np.repeat(is_word, counts)
    ids = np.empty(len(of_word), "<u4")
    ids[of_word], ids[~of_word] = words, others
    return ids


def _goes_apart(text: bytes) -> bool:
    """Whether a text may name a special token, has a capital with a combining mark or is largely in other scripts."""
    if b"<|" in text:
        return True
    return not text.isascii() and (8 * len(text.translate(None, LATIN_BYTES)) > len(text)
                                   or MARKED_CAPITAL.search(text) is not None)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[i for t, i in tokenizer.get_vocab().items() if t.endswith("</w>")]] = True

    def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row and how many each part has."""
        is_word = np.fromiter((ONE_WORD.fullmatch(p) is not None for p in parts), bool, len(parts))
        words, rest = list(compress(parts, is_word)), list(compress(parts, ~is_word))
        of_words = [np.zeros(0, "<u4")]
        for i in range(0, len(words), 2_000):  # words in one text, told apart by their last tokens
            text = b" ".join(words[i:i + 2_000]).decode()
            of_words.append(np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(of_words)
        of_rest = [e.ids for e in tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in rest],
                                                              add_special_tokens=False)]
        counts = np.zeros(len(parts), np.int64)
        counts[is_word] = np.diff(np.flatnonzero(ends_word[ids]), prepend=-1)
        counts[~is_word] = list(map(len, of_rest))
        return _in_turn(is_word, counts, ids, np.fromiter(chain.from_iterable(of_rest), "<u4")), counts

    return TextEncoder(encode, len(ends_word) - 1)


def encode_texts(vocabulary: str, texts: Iterable[bytes | None]) -> list[bytes]:
    """Ids of UTF-8 texts as little-endian unsigned 32-bit integers; None counts as empty."""
    return list(_encoder(vocabulary).encode(texts))


def with_token_ids(spark: SparkSession, docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``, read from its whole ``text``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text has no
    ids. Other columns of ``docs`` are not read.
    """
    shared = spark.sparkContext.broadcast(vocabulary_json(vocabulary_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = encode_texts(shared.value, b["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(encode, "doc_id long, ids binary"))
