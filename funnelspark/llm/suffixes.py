"""Suffix arrays by induced sorting, with numpy working on whole buckets.

A suffix is of type S if it is smaller than the one that starts after it, else of
type L. Suffixes of type S right after one of type L ("leftmost smaller") are
sorted first; the order of all others follows in two passes, one over the buckets
of first letters upwards and one downwards (Nong, Zhang and Chan, "Two efficient
algorithms for linear time suffix array construction").
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in ascending order."""
    if len(text) < 2:
        return np.arange(len(text))
    return _Induction(text).sorted_suffixes()


class _Induction:
    def __init__(self, text: np.ndarray):
        self.text, n = text, len(text)
        place = np.arange(n, dtype=np.int32)
        # Equal letters in a row have the type of the last of them.
        decided = np.where(np.r_[text[:-1] != text[1:], True], place, np.int32(n))
        decided = np.minimum.accumulate(decided[::-1])[::-1]
        self.smaller = np.r_[text[:-1] < text[1:], False][decided]
        self.leftmost = np.r_[False, self.smaller[1:] & ~self.smaller[:-1]]
        sizes = np.bincount(text, minlength=256)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.letters = np.flatnonzero(sizes)

    def sorted_suffixes(self) -> np.ndarray:
        found = np.flatnonzero(self.leftmost).astype(np.int32)
        if len(found) > 1:
            order = self.induced(found[np.argsort(self.text[found], kind="stable")])
            found = found[_sorted_suffixes(self.names(order[self.leftmost[order]], found))]
        return self.induced(found)

    def names(self, ordered: np.ndarray, found: np.ndarray) -> np.ndarray:
        """A number for the substring from each leftmost smaller place to the next; equal ones share it."""
        n = len(self.text)
        length = np.zeros(n, np.int32)
        length[found[:-1]] = np.diff(found) + 1
        a, b = ordered[:-1], ordered[1:]
        same = (length[a] == length[b]) & (length[a] > 0)
        left, k = np.flatnonzero(same), 0
        while left.size:
            alike = self.text[a[left] + k] == self.text[b[left] + k]
            same[left[~alike]] = False
            k += 1
            left = left[alike & (length[a[left]] > k)]
        name = np.zeros(n, np.int32)
        name[ordered] = np.cumsum(np.r_[True, ~same])
        return name[found]

    def induced(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes in the order that follows from that of the leftmost smaller ones."""
        out = np.empty(len(self.text), np.int32)
        first = np.searchsorted(self.text[leftmost], np.arange(257))
        free = self.starts.copy()

        def append(suffixes: np.ndarray) -> None:
            before = suffixes[suffixes > 0] - 1
            before = before[~self.smaller[before]]
            letter, before, within, counts = _dealt(self.text, before)
            out[free[letter] + within] = before
            free[:] += counts

        append(np.array([len(self.text)], np.int32))
        for c in self.letters:
            done = self.starts[c]
            while done < free[c]:  # suffixes of this bucket bring in others of it
                done, wave = free[c], out[done:free[c]]
                append(wave)
            append(leftmost[first[c]:first[c + 1]])

        larger_end, free = free, self.ends.copy()

        def prepend(suffixes: np.ndarray) -> None:
            before = suffixes[suffixes > 0] - 1
            before = before[self.smaller[before]]
            letter, before, within, counts = _dealt(self.text, before)
            out[free[letter] - 1 - within] = before
            free[:] -= counts

        for c in self.letters[::-1]:
            done = self.ends[c]
            while done > free[c]:
                done, wave = free[c], out[free[c]:done][::-1]
                prepend(wave)
            prepend(out[self.starts[c]:larger_end[c]][::-1])
        return out


def _dealt(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes by first letter, in their order: the letters, suffixes, ranks within a letter and counts."""
    letter = text[suffixes]
    order = np.argsort(letter, kind="stable")
    letter = letter[order]
    counts = np.bincount(letter, minlength=256)
    return letter, suffixes[order], np.arange(len(order)) - (np.cumsum(counts) - counts)[letter], counts


def _sorted_suffixes(names: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a sequence of positive numbers in ascending order.

    There are too many different numbers here for buckets, so suffixes are sorted
    by as many first numbers as fit 63 bits, and then by twice as many each time.
    Only suffixes that still equal others are sorted again (Larsson and Sadakane,
    "Faster suffix sorting"). A rank is the first place in the order, from 1, of
    all suffixes that share it, so it holds while others are told apart.
    """
    n, bits = len(names), int(names.max()).bit_length()
    key, width = names.astype(np.int64), 1
    while (width + 1) * bits < 64 and width < n:
        key <<= bits
        key[:-width] += names[width:]
        width += 1
    order, at, rank = np.arange(n), np.arange(n), np.zeros(n, np.int64)
    while True:
        sort = np.argsort(key)
        key, some = key[sort], order[at][sort]
        order[at] = some
        new = np.r_[True, key[1:] != key[:-1]]
        rank[some] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        at = at[~(new & np.r_[new[1:], True])]
        if not len(at):
            return order
        some = order[at]
        after = some + width
        key = rank[some] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)], 0)
        width *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by its start, the length that it shares with the one before it in ``order``.

    In text order such a length is one less than the last, unless the letters
    before both suffixes differ. Only those places are compared, eight bytes at a
    time (Karkkainen, Manzini and Puglisi, "Permuted longest-common-prefix array").
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] < 1) | (text[:-1] != text[before[1:] - 1])
    padded = np.r_[text, np.zeros(16, np.uint8)]
    words = np.ndarray(n + 8, "<u8", padded, strides=(1,))
    a = np.flatnonzero(fresh & (before >= 0))
    b = before[a].astype(np.int64)
    room = n - np.maximum(a, b)
    shared, left = np.zeros(len(a), np.int64), np.arange(len(a))
    while left.size:
        differs = words[a[left] + shared[left]] ^ words[b[left] + shared[left]]
        lowest = differs & (~differs + np.uint64(1))
        bits = np.log2(np.where(differs == 0, np.uint64(1), lowest).astype(np.float64)).astype(np.int64)
        shared[left] += np.where(differs == 0, 8, bits // 8)
        left = left[(differs == 0) & (shared[left] < room[left])]
    at_fresh = np.zeros(n, np.int64)
    at_fresh[a] = np.minimum(shared, room)
    place = np.arange(n)
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.maximum(at_fresh[last] - (place - last), 0)
