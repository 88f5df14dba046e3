"""Filters URLs by rules and, where no rule speaks, by two character models.

The rules' verdicts are the models' examples: one model learns accepted URLs, one
rejected ones. Each is a variable-order Markov model of characters: the next
character's probability after two characters is smoothed by that after one, and
this by its overall share (Witten and Bell's rule). A URL's score is the mean
difference of both log-likelihoods per character, and the cut-off is the one that
best separates examples that the models have not seen.

URLs are spelled in :data:`LETTERS`, so there are at most ``len(LETTERS) ** 3``
(about 40,000) triples; the model has a row for each and can be sent to all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# "0" stands for any digit, "*" for any other character, "^" and "$" for begin and end.
LETTERS = LOWER + "0./-_%*^$"
ALLOW, BLOCK = "allow", "block"
# One example in so many is kept from the models to set the cut-off by.
HELD_BACK = 5


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW), Rule("example.com", "/de/", BLOCK),
         Rule("org", "/fr/", ALLOW))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    chosen = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        chosen = F.when(fits, F.lit(getattr(r, value))).otherwise(chosen)
    return chosen


def spelled(url: Column) -> Column:
    """The whole URL in :data:`LETTERS`, between marks of its begin and end; a null one as empty."""
    text = F.translate(F.coalesce(url, F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    return F.concat(F.lit("^^"), F.regexp_replace(text, "[^a-z0./_%-]", "*"), F.lit("$"))


def triples(spelling: str) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(spelling) - 2), lambda i: F.substring(F.col(spelling), i, F.lit(3)))


def character_models(examples: DataFrame) -> DataFrame:
    """For every ``triple`` the logarithm of how much likelier its last character is in accepted URLs.

    ``examples`` has a ``spelling`` and a ``label``: 1 for accepted, 0 for
    rejected, null for URLs that teach nothing but whose triples are needed.
    """
    seen = (examples.select("label", F.explode(triples("spelling")).alias("triple")).groupBy("triple")
            .agg(F.count_if(F.col("label") == 1).alias("n_1"), F.count_if(F.col("label") == 0).alias("n_0"))
            .withColumns({"last": F.substring("triple", 3, 1), "one": F.substring("triple", 2, 1),
                          "pair": F.substring("triple", 2, 2), "two": F.substring("triple", 1, 2)}))
    sums, odds = {}, {}
    for k in ("1", "0"):
        n = f"n_{k}"
        for name, keys in (("all", []), ("last", ["last"]), ("one", ["one"]), ("pair", ["pair"]), ("two", ["two"])):
            sums[f"{name}_{k}"] = F.sum(n).over(Window.partitionBy(*keys))
        for name in ("one", "two"):
            follows = F.when(F.col(n) > 0, F.col("last"))
            sums[f"{name}_kinds_{k}"] = F.size(F.collect_set(follows).over(Window.partitionBy(name)))
        c = {name: F.col(f"{name}_{k}") for name in ("all", "last", "one", "pair", "two", "one_kinds", "two_kinds")}
        share = (c["last"] + 1) / (c["all"] + len(LETTERS))
        after_one = F.when(c["one"] > 0, (c["pair"] + c["one_kinds"] * share) / (c["one"] + c["one_kinds"])).otherwise(share)
        odds[k] = F.when(c["two"] > 0, (F.col(n) + c["two_kinds"] * after_one) / (c["two"] + c["two_kinds"])).otherwise(after_one)
    return seen.withColumns(sums).select("triple", (F.log(odds["1"]) - F.log(odds["0"])).alias("gain"))


def best_cut(scored: DataFrame) -> float | None:
    """The score from which URLs are accepted, by examples with a ``score`` and a ``label``.

    It gives the highest sum of the shares of accepted and of rejected examples
    that are judged rightly, in steps of a hundredth; of equally good ones the
    highest counts. None without examples of both.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.count_if(F.col("label") == 1).alias("n_1"), F.count_if(F.col("label") == 0).alias("n_0")))
    from_here = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    gain = F.try_divide(F.sum("n_1").over(from_here), F.sum("n_1").over(everything)) - F.try_divide(
        F.sum("n_0").over(from_here), F.sum("n_0").over(everything))
    # Between two scores that occur, the cut-off lies in the middle.
    middle = (F.col("step") + F.coalesce(F.lead("step").over(Window.orderBy(F.desc("step"))), F.col("step"))) / 200
    steps = steps.select(gain.alias("gain"), middle.alias("cut")).where("gain is not null")
    return steps.agg(F.max(F.struct("gain", "cut"))["cut"]).first()[0]


def judged(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every ``url``.

    The longest fitting rule decides, else the models, which read the whole URL. A null URL, or one without
    ``://``, has an empty host and path. Without examples of both verdicts, URLs
    that no rule decides are allowed. Other columns are kept; columns of these
    four names are replaced.
    """
    host, path = F.col("host"), F.col("path")
    addressed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = addressed.withColumns({"rule": _by_rule(host, path, rules, "name"),
                                   "verdict": _by_rule(host, path, rules, "verdict")})
    label = F.when(F.col("verdict") == ALLOW, 1).when(F.col("verdict") == BLOCK, 0)
    urls = ruled.select(spelled(F.col("url")).alias("spelling"), label.alias("label"))
    held = F.pmod(F.xxhash64("spelling"), F.lit(HELD_BACK)) == 0
    models = character_models(urls.select("spelling", F.when(~held, F.col("label")).alias("label")))
    scores = (urls.distinct().select("spelling", "label", held.alias("held"), F.explode(triples("spelling")).alias("triple"))
              .join(F.broadcast(models), "triple")
              .groupBy("spelling", "label", "held").agg(F.avg("gain").alias("score")))
    cut = best_cut(scores.where("held and label is not null"))
    if cut is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))
    told = scores.where("label is null").select(F.col("spelling").alias("_spelling"), F.col("score").alias("_score"))
    by_model = F.when(F.col("_score") >= cut, ALLOW).otherwise(BLOCK)
    # Only URLs that no rule decides look for their score.
    wanted = F.when(F.col("verdict").isNull(), spelled(F.col("url")))
    return (ruled.join(told, wanted == F.col("_spelling"), "left")
            .withColumn("verdict", F.coalesce("verdict", by_model)).drop("_spelling", "_score"))
