"""Finds stretches of text that repeat the same words over and over.

A run is a stretch of words that repeats with some period and can't be made longer. The
words of many documents lie side by side in one enhanced suffix array: sorted suffixes,
their places, and the lengths of common prefixes. Ranks start with the document, so no
two documents share a prefix.

The suffixes of one interval of common prefix length d begin with the same d words. If
suffixes i and i + d are both in it, but part right after these words, the words from i
on are a square, the same d words twice, which can't be moved right. It is enough to
test the suffixes of all but the largest child of every interval, looking d words ahead
and back in the table of places. Moved left as far as the words allow, such a square
covers exactly its run (after Stoye and Gusfield, "Simple and flexible detection of
contiguous repeats using a suffix tree", here without a tree).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least so many words and repeats its period so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
# Documents are taken together until they have so many words; a longer one comes alone.
WORDS_TOGETHER = 300_000
RUN = "array<struct<start: long, length: long, period: long>>"


def suffix_ranks(words: np.ndarray, document: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ... the rank of every place by its next 2 ** k words, until no two are equal.

    Equal stretches have equal ranks, and the last list is the suffixes' order. Every
    document must end with a word of its own.
    """
    n = len(words)
    key = document * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    ranks, key = np.empty(n, np.int64), key[order]
    head = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[head, n])
    ranks[order] = np.repeat(head, sizes)
    levels, open_places, length = [ranks], order[np.repeat(sizes > 1, sizes)], 1
    while len(open_places):
        old = ranks[open_places]
        key = old * n + ranks[open_places + length]
        order = np.argsort(key, kind="stable")
        open_places, old, key = open_places[order], old[order], key[order]
        at = np.arange(len(key))
        new_class = np.r_[True, old[1:] != old[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        within = np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_class, at, 0))
        ranks = ranks.copy()
        ranks[open_places] = old + within
        levels.append(ranks)
        head = np.flatnonzero(new_key)
        sizes = np.diff(np.r_[head, len(key)])
        open_places, length = open_places[np.repeat(sizes > 1, sizes)], 2 * length
    return levels


def common_prefixes(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """For every suffix in order the words it shares with the one before, 0 for the first."""
    out = np.zeros(len(suffixes), np.int64)
    at = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    a, b = suffixes[at - 1], suffixes[at]
    shared = np.zeros(len(at), np.int64)
    for k in reversed(range(len(levels) - 1)):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    out[at] = shared
    return out


def intervals(prefixes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The widest ranges of suffixes around ``at`` that share at least as many words as there."""
    least, size = [np.r_[prefixes, 0]], 1
    while size < len(prefixes) and least[-1].any():
        previous = least[-1]
        least.append(np.minimum(previous, np.r_[previous[size:], np.zeros(min(size, len(previous)), np.int64)]))
        size *= 2
    depth, first, end = prefixes[at], at.copy(), at + 1
    for k in reversed(range(len(least))):
        before = np.maximum(first - (1 << k), 0)
        first = np.where((first >= 1 << k) & (least[k][before] >= depth), before, first)
        end += (least[k][np.minimum(end, len(prefixes))] >= depth).astype(np.int64) << k
    return first - 1, end


def branching_squares(suffixes: np.ndarray, places: np.ndarray, prefixes: np.ndarray,
                      fewest: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of all squares that can't move right, from intervals of ``fewest`` suffixes or more."""
    split = np.flatnonzero(prefixes)
    first, end = intervals(prefixes, split)
    wide = end - first >= fewest
    split, first, end = split[wide], first[wide], end[wide]
    if not len(split):
        return split, split
    order = np.argsort(first * (len(suffixes) + 1) + end, kind="stable")
    split, first, end = split[order], first[order], end[order]
    opens = np.r_[True, (first[1:] != first[:-1]) | (end[1:] != end[:-1])]
    head = np.flatnonzero(opens)
    interval = np.cumsum(opens) - 1
    # The children of an interval begin at its first suffix and at each of its splits.
    child_end = np.where(np.r_[opens[1:], True], end, np.r_[split[1:], 0])
    starts, ends = np.r_[first[head], split], np.r_[split[head], child_end]
    of = np.r_[np.arange(len(head)), interval]
    by_size = np.lexsort((starts - ends, of))
    largest = by_size[np.r_[True, np.diff(of[by_size]) != 0]]
    small = np.ones(len(of), bool)
    small[largest] = False
    starts, ends, of = starts[small], ends[small], of[small]

    sizes = ends - starts
    child = np.repeat(np.arange(len(sizes)), sizes)
    member = suffixes[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[child]]
    home = head[of[child]]
    depth, found = prefixes[split[home]], []
    for step in (depth, -depth):
        other = member + step
        inside = (other >= 0) & (other < len(suffixes))
        rank = places[np.where(inside, other, 0)]
        inside &= (first[home] <= rank) & (rank < end[home]) & ((rank < starts[child]) | (rank >= ends[child]))
        found.append(np.stack([np.minimum(member, other)[inside], depth[inside]]))
    start, half = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, half


def runs(words: np.ndarray, document: np.ndarray, least_words: int = LEAST_WORDS,
         least_times: int = LEAST_TIMES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs, by start and then period.

    ``words`` are numbers, and every document ends with a word of its own.
    A run repeats at least twice, whatever ``least_times`` says.
    """
    levels = suffix_ranks(words, document)
    places = levels[-1]
    suffixes = np.empty_like(places)
    suffixes[places] = np.arange(len(places))
    # What repeats n times occurs n times, so its interval has n suffixes.
    start, period = branching_squares(suffixes, places, common_prefixes(levels, suffixes), max(2, int(least_times)))
    end = start + 2 * period
    for k in reversed(range(len(levels) - 1)):
        before = start - (1 << k)
        same = (before >= 0) & (levels[k][np.maximum(before, 0)] == levels[k][np.maximum(before, 0) + period])
        start = np.where(same, before, start)
    length = end - start
    long = length >= np.maximum(least_words, least_times * period)
    start, length, period = start[long], length[long], period[long]
    # A run of period p is one of 2p, 3p, ... as well: the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _together(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for words in texts:
        if held and size + len(words) > WORDS_TOGETHER:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def runs_of_texts(texts: list[list[bytes]], least_words: int, least_times: int) -> Iterator[list[tuple[int, int, int]]]:
    """For each text, a list of words, its runs as (start, length, period)."""
    for some in _together(texts):
        numbers = {w: i for i, w in enumerate(set(itertools.chain.from_iterable(some)), 1)}
        ends = np.cumsum([len(words) + 1 for words in some])
        flat = np.fromiter((i for words in some for i in itertools.chain(map(numbers.__getitem__, words), (0,))),
                           np.int64, int(ends[-1]))
        document = np.repeat(np.arange(len(some)), np.diff(np.r_[0, ends]))
        start, length, period = runs(flat, document, least_words, least_times)
        of = document[start]
        found = list(zip((start - np.r_[0, ends][of]).tolist(), length.tolist(), period.tolist()))
        bounds = np.searchsorted(of, np.arange(len(some) + 1)).tolist()
        yield from (found[a:b] for a, b in itertools.pairwise(bounds))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of every run only what comes first once."""
    if found:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = list(itertools.compress(words, (np.cumsum(dropped[:-1]) == 0).tolist()))
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row's whole ``text``.

    Words are what lies between ASCII white space, numbered from 0. ``runs`` lists
    every run of at least ``least_words`` words and ``least_times`` repetitions with its
    start, length and smallest period, by start and then period. ``collapsed`` has the
    words joined by single spaces, without those that a run repeats. A null, empty or
    blank text has no runs and collapses to an empty one. Every row counts for itself,
    repeated ones too, and other columns are not read.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [(t or b"").split() for t in b["text"].to_pylist()]
            found = list(runs_of_texts(texts, least_words, least_times))
            rows = [[dict(zip(("start", "length", "period"), r)) for r in one] for one in found]
            kept = [collapsed(*both).decode("utf-8", "replace") for both in zip(texts, found)]
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(rows, pa.list_(run)), pa.array(kept, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return (docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUN}, collapsed string"))
