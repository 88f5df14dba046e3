"""Finds credentials in texts: known forms, and any token that passes as random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings. Beyond them, every long token whose letters and digits fit
a binary-to-text encoding takes five tests of randomness: chi-squared for even use
of the alphabet, the share of one class of its characters, that of the letters most
common in words, runs above and below its middle, and correlation of neighbours. The smallest p-value counts, corrected
for their number. Ordinary names fail; a token that isn't dismissed is a secret. Dismissals are controlled for false
discovery by Benjamini and Hochberg's rule, for each encoding and length band
on its own, as the tests tell more of long tokens than of short ones.

All of it is built of Spark's own functions. Only counts per p-value step reach
the driver: at most :data:`STEPS` for each encoding and power-of-two length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.functions.stats import normal_upper_tail, two_sided_p

# Kind, pattern, the part whose length counts, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COMMON_LETTERS = "etaoinsrlETAOINSRL"
# Encoding, the characters its tokens are made of, and its alphabet, which starts with
# the class whose share is tested. A token counts for the first that it fits; a short
# random one can lack a whole class, so none is demanded.
ENCODINGS = (
    ("hex", r"^[0-9a-f]+$", DIGITS + "abcdef"),
    ("upper hex", r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", r"^[A-Z2-7]+$", "234567" + UPPER),
    ("lower base32", r"^[a-z2-7]+$", "234567" + LOWER),
    ("base36", r"^[A-Z0-9]+$", DIGITS + UPPER),
    ("lower base36", r"^[a-z0-9]+$", DIGITS + LOWER),
    ("base62", r"^[A-Za-z0-9]+$", LOWER + UPPER + DIGITS),
    ("base64", r"^[A-Za-z0-9+/]+$", LOWER + UPPER + DIGITS + "+/"),
    ("base64url", r"^[A-Za-z0-9_-]+$", LOWER + UPPER + DIGITS + "-_"),
)
FALSE_DISCOVERIES = 0.05
# p-values are compared in steps of a twentieth of a power of ten.
STEPS, PER_TEN = 400, 20
TESTS = 5
REPLACEMENT = "[secret]"

MATCHES = "array<struct<start:int,end:int,match:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from the left, each with its place in code points, the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(MATCHES).alias("found"))

    def add(done: Column, x: Column) -> Column:
        begin = done["end"] + x["gap"]
        end = begin + F.length(x["match"])
        one = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(done["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("match"), F.length(g).alias("gap")))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(pairs, start, add, lambda done: done["found"])).otherwise(
        F.array().cast(MATCHES))


def _spans(found: Column, order: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind")))


def known_spans(text: Column) -> dict[str, Column]:
    """For each known form its spans: ``start``, ``order`` of the kind, ``end`` and ``kind``."""
    spans = {}
    for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        fits = _long_enough(pattern, group, least)
        spans[kind] = _spans(F.filter(matches(text, pattern), fits), order, kind)
    return spans


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least


def _first_fitting(token: Column, values: list[str]) -> Column:
    chosen = F.lit(None).cast("string")
    for (_, looks, _), value in reversed(list(zip(ENCODINGS, values))):
        chosen = F.when(F.rlike(token, F.lit(looks)), F.lit(value)).otherwise(chosen)
    return chosen


def tested_tokens(text: Column) -> Column:
    """Tokens that fit an encoding: ``start``, ``end``, ``match``, ``stratum`` and the ``step`` of their p-value."""
    tokens = F.transform(matches(text, TOKEN), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("match"),
        _first_fitting(m["match"], [e[0] for e in ENCODINGS]).alias("encoding"),
        _first_fitting(m["match"], [e[2] for e in ENCODINGS]).alias("alphabet")))
    tokens = F.filter(tokens, lambda m: m["encoding"].isNotNull())
    coded = F.transform(tokens, lambda m: m.withField("codes", F.transform(
        F.split(m["match"], ""), lambda c: (F.instr(m["alphabet"], c) - 1).cast("double"))))
    measured = F.transform(coded, lambda m: m.withField("z", _statistics(m)))
    with_p = F.transform(measured, lambda m: m.withField("p", F.array_min(F.array(
        normal_upper_tail(m["z"]["uneven"]), *(two_sided_p(m["z"][t]) for t in ("share", "common", "runs", "serial"))))))
    return F.transform(with_p, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("match"),
        F.concat_ws(" ", m["encoding"], F.floor(F.log2(F.length(m["match"]))).cast("string")).alias("stratum"),
        F.floor(-PER_TEN * F.log10(F.least(F.lit(1.0), F.greatest(TESTS * m["p"], F.lit(10.0 ** (-STEPS / PER_TEN))))))
        .cast("int").alias("step")))


def _common_letters(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, COMMON_LETTERS, ""))).cast("double")


def _statistics(m: Column) -> Column:
    """Standard normal values of the five tests, under even and independent use of the alphabet."""
    x, n, k = m["codes"], F.length(m["match"]).cast("double"), F.length(m["alphabet"]).cast("double")
    squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda s, c: s + F.pow(
        F.size(F.filter(x, lambda y: y == c)).cast("double"), F.lit(2.0)))
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    digits, lower = F.lit(len(DIGITS)), F.lit(len(LOWER))
    tested = F.when(k == 32, F.lit(6)).when(k > 36, lower).otherwise(digits).cast("double")
    expected = n * tested / k
    share = (F.size(F.filter(x, lambda c: c < tested)).cast("double") - expected) / F.sqrt(expected * (1 - tested / k))
    in_alphabet, in_token = (_common_letters(m[c]) for c in ("alphabet", "match"))
    common = (in_token - n * in_alphabet / k) / F.sqrt(n * in_alphabet / k * (1 - in_alphabet / k))
    middle = (k - 1) / 2
    pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    # Each neighbour differs in side with probability one half, as the middle halves the alphabet.
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    # Neighbours' products around the known mean have the known variance squared.
    products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    serial = products / (F.sqrt(n - 1) * (k * k - 1) / 12)
    return F.struct(uneven.alias("uneven"), share.alias("share"), common.alias("common"), runs.alias("runs"), serial.alias("serial"))


def dismissal_steps(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[str, int]:
    """For each encoding and length band the least p-value step at which tokens are dismissed."""
    # Copies of a token are one finding.
    tokens = docs.select(F.explode(tested_tokens(F.col("text"))).alias("t")).select("t.stratum", "t.step", "t.match")
    counted = tokens.distinct().groupBy("stratum", "step").agg(F.count(F.lit(1)).alias("n"))
    beyond = Window.partitionBy("stratum").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    largest_p = F.pow(F.lit(10.0), -F.col("step") / PER_TEN)
    allowed = false_discoveries * F.sum("n").over(beyond) / F.sum("n").over(Window.partitionBy("stratum"))
    rows = (counted.select("stratum", "step", (largest_p <= allowed).alias("dismissed"))
            .where("dismissed").groupBy("stratum").agg(F.min("step").alias("step")).collect())
    return {r["stratum"]: r["step"] for r in rows}


def with_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES, column: str = "secrets") -> DataFrame:
    """``docs`` and ``column``: the spans of every secret in the whole ``text``.

    A span has ``start``, ``end`` (code points, exclusive), ``kind`` and the
    ``order`` of its kind, and spans are sorted by start, then kind. Spans of
    different kinds may overlap. A null or empty text has none. Columns of
    ``docs`` are kept, but for one of the same name as ``column``, which is replaced.
    """
    steps = dismissal_steps(docs, false_discoveries)
    text = F.coalesce(F.col("text"), F.lit(""))

    def stays(t: Column) -> Column:
        out = F.lit(False)
        for stratum, step in steps.items():
            out = out | ((t["stratum"] == stratum) & (t["step"] >= step))
        return ~out

    random = _spans(F.filter(tested_tokens(text), stays), len(KNOWN_FORMS), RANDOM)
    return docs.withColumn(column, F.array_sort(F.concat(*known_spans(text).values(), random)))


def number_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def without_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; rows without one and all other columns are unchanged."""
    spans = "_" * (1 + max(map(len, docs.columns)))  # longer than any name in use
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.lit(REPLACEMENT)))).otherwise(
            done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    rest = F.length("text")
    clean = F.aggregate(spans, start, cut, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, rest)))
    return (with_secrets(docs, false_discoveries, spans)
            .withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
            .select(*docs.columns))
