"""Byte-pair encoding of many words at once in rounds of numpy merges.

The symbols of all words lie in one flat array. Each round looks up every
neighbouring pair in the sorted keys of the merge table by binary search, finds
each word's pair of lowest rank and merges it, in all words together. A word
leaves the array once none of its pairs can merge.

Text around the words is treated as the vocabulary file asks: composed to NFC,
lower-cased, cut into letter runs, single digits and symbol runs, with white
space dropped, and each word's last byte marked as its end.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.tokens import ONE_WORD, PartStore, vocabulary_json

WORD_END = "</w>"
# The vocabulary file's split rule.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Capitals of Unicode 16 and 17 and their small letters, which Python may not know yet.
LATER_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
    0xA7DC: 0x019B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter by which a byte-level vocabulary writes each byte value.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Merges:
    """A vocabulary and its merge table as arrays."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        ids = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        tokens = {i: t for t, i in (ids | self.special).items()}
        self.size = max(tokens) + 1
        self.spaced = [" " + tokens.get(i, "") for i in range(self.size)]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + WORD_END] for c in letters], np.int64)

        pairs = [(p.split(" ") if isinstance(p, str) else p) for p in file["model"]["merges"]]
        left, right, made = (np.array([ids[t] for t in column], np.int64)
                             for column in zip(*((a, b, a + b) for a, b in pairs)))
        ranks = np.arange(len(pairs))
        # Where a merge makes a symbol that an earlier merge takes up, that earlier
        # one comes next, so only one place may be merged at a time.
        first_use = np.full(self.size, NEVER)
        np.minimum.at(first_use, np.concatenate([left, right]), np.concatenate([ranks, ranks]))
        order = np.argsort(left * self.size + right)
        self.keys = (left * self.size + right)[order]
        self.ranks = ranks[order]
        self.made = made
        self.everywhere = first_use[made] > ranks

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of symbol pairs; NEVER where the table has no such pair."""
        keys = left * self.size + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.ranks[at], NEVER)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and the places where each word's ids end.

        Words are given as their UTF-8 bytes, at least one each.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done = [(word[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            ranks = np.full(len(symbols), NEVER)
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
            ranks[starts[1:] - 1] = NEVER
            lowest = np.minimum.reduceat(ranks, starts)
            best = np.repeat(lowest, np.diff(np.r_[starts, len(symbols)]))
            over = best == NEVER
            done.append((word[over], symbols[over]))
            at = np.flatnonzero((ranks == best) & ~over)
            at = at[self._chosen(at, ranks[at], word[at])]
            symbols[at] = self.made[ranks[at]]
            kept = ~over
            kept[at + 1] = False
            symbols, word = symbols[kept], word[kept]
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.searchsorted(word[order], np.arange(len(words)), "right")

    def _chosen(self, at: np.ndarray, ranks: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of each word's places of its lowest pair, those to merge in this round."""
        if not len(at):
            return np.zeros(0, bool)
        # Places in a row overlap, as in "aaa": every second one merges, from the left.
        n = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], n, 0))
        first = np.r_[True, word[1:] != word[:-1]]
        return ((n - run) % 2 == 0) & (self.everywhere[ranks] | first)

    def encode_parts(self, parts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """For each part of a text its ids and its tokens, each token after a space."""
        specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        items: list[list[int | bytes]] = []
        for part in parts:
            text = part.decode("utf-8", "replace")
            if ONE_WORD.fullmatch(part):
                items.append([text.lower().encode()])
                continue
            items.append([])
            for p in specials.split(text) if specials and "<" in text else [text]:
                items[-1] += [self.special[p]] if p in self.special else [w.encode() for w in _words(p)]
        words = list({w for i in items for w in i if isinstance(w, bytes)})
        ids, ends = self.encode_words(words)
        data, tokens, ends = ids.astype("<u4").tobytes(), [self.spaced[i] for i in ids.tolist()], ends.tolist()
        made = {w: (data[4 * a:4 * b], "".join(tokens[a:b]).encode()) for w, a, b in zip(words, [0, *ends], ends)}
        made |= {i: (i.to_bytes(4, "little"), self.spaced[i].encode()) for i in self.special.values()}
        for i in items:
            yield made[i[0]] if len(i) == 1 else tuple(b"".join(made[w][k] for w in i) for k in (0, 1))


@lru_cache(maxsize=1)
def _later_kinds() -> dict[str, str]:
    """A letter or digit to stand for each character that Python doesn't know and the tokenizers library takes for one."""
    from tokenizers import Regex, pre_tokenizers

    unknown = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    kinds = {}
    for kind, example in ((r"\p{L}+", "a"), (r"\p{N}+", "1")):
        found = pre_tokenizers.Split(Regex(kind), "removed", invert=True).pre_tokenize_str(unknown)
        kinds |= dict.fromkeys("".join(piece for piece, _ in found), example)
    return kinds


def _words(text: str) -> list[str]:
    if text.isascii():
        return WORDS.findall(text.lower())
    text = unicodedata.normalize("NFC", text)
    # Letter by letter: the form of a sigma doesn't depend on its place in the word.
    text = "".join(c.lower() for c in text).translate(LATER_CAPITALS)
    known = "".join(_later_kinds().get(c, "\0") if unicodedata.category(c) == "Cn" else c for c in text)
    return [text[slice(*m.span())] for m in WORDS.finditer(known)]


@lru_cache(maxsize=1)
def _store(vocabulary: str) -> PartStore:
    return PartStore(Merges(vocabulary).encode_parts, kept=300_000)


def encode_and_decode(vocabulary: str, texts: Iterable[bytes | None]) -> Iterator[tuple[bytes, bytes]]:
    """Each UTF-8 text's ids (little-endian unsigned 32-bit) and the text they decode to.

    The vocabulary has no decoder, so decoding joins the tokens with spaces,
    special ones included. None counts as empty.
    """
    for parts in _store(vocabulary).parts(texts):
        yield b"".join(p[0] for p in parts), b"".join(p[1] for p in parts)[1:]


def encoded_documents(spark: SparkSession, docs: DataFrame, vocabulary_path: str | None = None,
                      digests_only: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` of each row's whole ``text``.

    A null or empty text has no ids and decodes to an empty text. Repeated rows
    are encoded each; other columns are not read. With ``digests_only`` the last
    two are ``ids_sha256`` and ``decoded_sha256`` in lower-case hex, so that no
    text leaves the worker.
    """
    shared = spark.sparkContext.broadcast(vocabulary_json(vocabulary_path))
    names = ["ids_sha256", "decoded_sha256"] if digests_only else ["ids", "decoded"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, ids, decoded = [], [], []
            for i, text in encode_and_decode(shared.value, b["text"].to_pylist()):
                counts.append(len(i) // 4)
                ids.append(hashlib.sha256(i).hexdigest() if digests_only else i)
                decoded.append(hashlib.sha256(text).hexdigest() if digests_only else text.decode())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string() if digests_only else pa.binary()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", *names])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(encode, f"doc_id long, n_tokens long, {names[0]} {'string' if digests_only else 'binary'}, "
                                f"{names[1]} string"))
