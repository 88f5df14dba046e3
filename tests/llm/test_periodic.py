"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from funnelspark.llm import jobs, periodic

r = random.Random(8)


def _searched(words: list, least_words: int = 6, least_times: int = 4) -> list[tuple]:
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            one = words[start:start + length]
            if i > start and length >= max(least_words, least_times * q) and not any(one[p:] == one[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda x: (x[0], x[2]))


def _text(letters: int) -> list[bytes]:
    words = [b"%d" % r.randrange(letters) for _ in range(r.randrange(50))]
    at, period = r.randrange(len(words) + 1), r.randrange(1, 7)
    return words[:at] + words[at:at + period] * r.randrange(1, 8) + words[at + period:]


@pytest.mark.parametrize("least_words,least_times", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_a_search_of_every_period(least_words, least_times):
    texts = [_text(r.choice([1, 2, 3, 9])) for _ in range(500)] + [[], [b"a"], [b"a"] * 3_000]
    found = list(periodic.runs_of_texts(texts[:-1], least_words, least_times))
    assert found == [_searched(t, least_words, least_times) for t in texts[:-1]]
    assert list(periodic.runs_of_texts(texts[-1:], least_words, least_times)) == [[(0, 3_000, 1)]]


def test_documents_are_summarised_and_keep_what_comes_first(spark, documents):
    # Made-up text that repeats itself.
    texts = [None, "", " \t\n", "no no no no no no", "x  a b\ta b a b a b a y", "a a a a " * 4, "ja " * 50_000,
             "one two three", "one two three"]
    texts += [" ".join(w.decode() for w in _text(2)) for _ in range(100)]
    rows = jobs.summarised_runs(documents([*enumerate(texts), (None, "b " * 6)])).collect()
    assert len(rows) == len(texts) + 1
    for x in rows:
        words = ("b " * 6 if x.doc_id is None else texts[x.doc_id] or "").encode().split()
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else _searched(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        longest = min(runs, key=lambda y: (-y[1], y[0], y[2]), default=None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert (x.n_runs, x.start, x.length, x.period) == (len(runs), *(longest or (None,) * 3))
        assert x.exponent_milli == (longest and 1000 * longest[1] // longest[2])
        assert x.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert x.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_an_empty_table_has_no_rows(documents):
    assert periodic.periodic_runs(documents([])).count() == 0
