"""The test statistics against known answers, closed forms and brute force."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from funnelspark.functions.stats import TestSettings as Settings
from funnelspark.functions.stats import normal_upper_tail, two_proportion_test
from funnelspark.operators.experiment import experiment_stats, power_analysis, required_sample_size
from funnelspark.sources.tables import ARM_COUNTS_SCHEMA


def test_tail_matches_erfc(spark):
    xs = [i / 10 for i in range(-80, 400)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", normal_upper_tail(F.col("x")).alias("q")).collect()
    for r in got:
        want = 0.5 * math.erfc(r["x"] / math.sqrt(2))
        # Beyond x = 37 the tail is returned as 0; its true value is below 1e-299.
        assert r["q"] == pytest.approx(want, rel=1e-8, abs=1e-298)


# Known answers computed from the formulas with math.erfc and NormalDist.
KNOWN = [
    (1, 0, 1, 1, -1.41421356, 0.157299207, 1, 1, 0, 1),
    (1000, 100, 1000, 130, -2.10274061, 0.0354884505, 0.00206793444, 0.0579320656, 0.03758721, 1),
    (10000, 740, 10000, 780, -1.06733859, 0.285818968, -0.00334502877, 0.0113450288, 0.010371467, 1),
    (5200, 520, 4800, 480, 0, 1, -0.011769203, 0.011769203, 0.016483082, 6.33424837e-05),
]


def _test_row(spark, n_a, x_a, n_b, x_b, settings=Settings()):
    df = spark.createDataFrame([(n_a, x_a, n_b, x_b)], "nA long, xA long, nB long, xB long")
    stats = two_proportion_test(F.col("nA"), F.col("xA"), F.col("nB"), F.col("xB"), settings)
    return df.select(*[c.alias(k) for k, c in stats.items()]).first()


@pytest.mark.parametrize("row", KNOWN)
def test_known_answers(spark, row):
    n_a, x_a, n_b, x_b, z, p, lo, hi, mde, srm = row
    r = _test_row(spark, n_a, x_a, n_b, x_b)
    assert r["z_stat"] == pytest.approx(z, abs=1e-7)
    assert r["p_value"] == pytest.approx(p, rel=1e-6)
    assert r["ci_low"] == pytest.approx(lo, abs=1e-8)
    assert r["ci_high"] == pytest.approx(hi, abs=1e-8)
    assert r["mde"] == pytest.approx(mde, abs=1e-7)
    assert r["srm_p_value"] == pytest.approx(srm, rel=1e-6)


def test_significant_yet_underpowered(spark):
    r = _test_row(spark, 1000, 100, 1000, 130)
    assert r["significant"] is True and r["underpowered"] is True


def test_swapping_arms_negates_z_and_keeps_p(spark):
    a = _test_row(spark, 1000, 100, 900, 130)
    b = _test_row(spark, 900, 130, 1000, 100)
    assert a["z_stat"] == pytest.approx(-b["z_stat"])
    assert a["p_value"] == pytest.approx(b["p_value"])


def test_no_conversions_gives_nulls(spark):
    r = _test_row(spark, 100, 0, 100, 0)
    assert r["z_stat"] is None and r["p_value"] is None and r["relative_uplift"] is None
    assert r["significant"] is None


def test_rate_above_one_nulls_the_verdicts(spark):
    r = _test_row(spark, 10, 12, 10, 3)
    for c in ("z_stat", "p_value", "significant", "ci_low", "ci_high", "mde", "underpowered"):
        assert r[c] is None
    assert r["absolute_uplift"] == pytest.approx(0.3 - 1.2)


def _arm_counts(spark, rows):
    return spark.createDataFrame(rows, ARM_COUNTS_SCHEMA)


def test_power_example(spark):
    df = _arm_counts(spark, [(1, "users", "A", 1000, 100), (1, "users", "B", 1000, 130)])
    r = power_analysis(df).first()
    assert r["cohens_h"] == pytest.approx(0.0942248597, rel=1e-8)
    assert r["power"] == pytest.approx(0.558445155, rel=1e-7)


def test_experiment_validity(spark):
    # Made-up arm counts: a repeated row, a missing arm, a third arm and a doubled key.
    rows = [(1, "users", "A", 100, 10), (1, "users", "A", 100, 10), (1, "users", "B", 100, 12),
            (2, "users", "A", 100, 10),
            (3, "users", "A", 100, 10), (3, "users", "B", 100, 10), (3, "users", "C", 100, 10),
            (4, "users", "A", 100, 10), (4, "users", "A", 90, 10), (4, "users", "B", 100, 10),
            (5, "users", "A", 100, None), (5, "users", "B", 100, 10)]
    got = {r["experiment_id"]: r for r in experiment_stats(_arm_counts(spark, rows)).collect()}
    assert got[1]["valid"] and got[1]["population_A"] == 100
    assert not got[2]["valid"] and got[2]["population_A"] is None
    assert not got[3]["valid"] and not got[4]["valid"]
    assert got[5]["valid"] and got[5]["cr_A"] is None and got[5]["z_stat"] is None
    assert got[5]["srm_p_value"] == pytest.approx(1.0)


def _brute_units(p: float, lift: float = 0.1) -> int | None:
    nd = NormalDist()
    za = nd.inv_cdf(0.975)
    t = p * (1 + lift)
    if not p or t > 1:
        return None
    h = abs(2 * math.asin(math.sqrt(t)) - 2 * math.asin(math.sqrt(p)))
    n = 1
    while True:
        k = h * math.sqrt(n / 2)
        if (1 - nd.cdf(za - k)) + (1 - nd.cdf(za + k)) >= 0.8:
            return n
        n += 1


def test_required_sample_size_matches_search(spark):
    rows = []
    for i, (n, x) in enumerate([(1000, 100), (5000, 37), (200, 150), (400, 9), (10, 10), (50, 0)]):
        rows += [(i, "users", "A", n, x), (i, "users", "B", n, x)]
    got = {r["experiment_id"]: r for r in required_sample_size(_arm_counts(spark, rows)).collect()}
    for i, (n, x) in enumerate([(1000, 100), (5000, 37), (200, 150), (400, 9), (10, 10), (50, 0)]):
        want = _brute_units(x / n)
        assert got[i]["units_per_arm"] == want
        if want is not None:
            assert got[i]["enough"] == (n >= want)
