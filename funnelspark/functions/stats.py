"""Two-proportion test statistics as Spark Column expressions.

The tests work on counts that Spark has already aggregated, so every
statistic is a handful of arithmetic expressions evaluated per result row:
one job can test any number of levels, weeks, segments or experiments with
no ``collect`` and no Python UDF.

Spark has no ``erf``; the standard normal tail uses Hart's rational
approximation with West's continued fraction in the far tail (Hart,
*Computer Approximations*, 1968; West, "Better approximations to cumulative
normal functions", 2005). It agrees with ``math.erfc`` to about 1e-15.

Conventions shared by all tests: a zero divisor gives NULL (``try_divide``),
a rate above 1 makes the z-test, interval and power verdicts NULL, and a
verdict on a NULL value is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart's rational approximation of the normal tail, highest power first.
TAIL_NUMERATOR = (
    0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
# Where the rational form hands over to the continued fraction, and where the tail is 0.
TAIL_SPLIT = 7.07106781186547
TAIL_END = 37.0
SQRT_TWO_PI = 2.506628274631

SRM_THRESHOLD = 0.01


def normal_quantile(p: float) -> float:
    """Standard normal quantile, computed once on the driver for a parameter."""
    return NormalDist().inv_cdf(p)


def _horner(x: Column, coefficients: tuple[float, ...]) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def _tail_nonnegative(x: Column) -> Column:
    rational = F.exp(-x * x / 2) * _horner(x, TAIL_NUMERATOR) / _horner(x, TAIL_DENOMINATOR)
    fraction = x + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = x + F.lit(k) / fraction
    far = F.exp(-x * x / 2) / fraction / F.lit(SQRT_TWO_PI)
    # Written without ``otherwise`` so that a NULL argument stays NULL.
    return (F.when(x < TAIL_SPLIT, rational)
            .when(x < TAIL_END, far)
            .when(x >= TAIL_END, F.lit(0.0)))


def normal_upper_tail(x: Column) -> Column:
    """Q(x) = P(Z > x) for a standard normal Z; NULL stays NULL."""
    ax = F.abs(x)
    q = _tail_nonnegative(ax)
    return F.when(x >= 0, q).otherwise(F.lit(1.0) - q)


def two_sided_p(z: Column) -> Column:
    """2 Q(|z|)."""
    return F.lit(2.0) * _tail_nonnegative(F.abs(z))


def rate(conversions: Column, population: Column) -> Column:
    return F.try_divide(conversions.cast("double"), population.cast("double"))


@dataclass(frozen=True)
class TestSettings:
    """Significance level, target power and the sample-ratio threshold."""

    alpha: float = 0.05
    power: float = 0.80
    srm_threshold: float = SRM_THRESHOLD

    @property
    def z_alpha(self) -> float:
        return normal_quantile(1 - self.alpha / 2)

    @property
    def z_power(self) -> float:
        return normal_quantile(self.power)


def pooled_z(n_a: Column, x_a: Column, n_b: Column, x_b: Column) -> Column:
    """Pooled two-proportion z statistic, computed as A minus B."""
    cr_a, cr_b = rate(x_a, n_a), rate(x_b, n_b)
    q = rate(x_a + x_b, n_a + n_b)
    inv = F.try_add(F.try_divide(F.lit(1.0), n_a.cast("double")),
                    F.try_divide(F.lit(1.0), n_b.cast("double")))
    se = F.sqrt(q * (F.lit(1.0) - q) * inv)
    return F.try_divide(cr_a - cr_b, se)


def rates_valid(cr_a: Column, cr_b: Column) -> Column:
    """True when both rates are proportions; NULL when either is undefined."""
    return (cr_a >= 0) & (cr_a <= 1) & (cr_b >= 0) & (cr_b <= 1)


def srm_p_value(n_a: Column, n_b: Column) -> Column:
    """Chi-square test of a 50/50 split with one degree of freedom."""
    stat = F.try_divide(F.abs(n_a - n_b).cast("double"), F.sqrt((n_a + n_b).cast("double")))
    return two_sided_p(stat)


def two_proportion_test(n_a: Column, x_a: Column, n_b: Column, x_b: Column,
                        settings: TestSettings = TestSettings(), p_value: Column | None = None,
                        srm_p: Column | None = None) -> dict[str, Column]:
    """Every statistic of the A/B test, keyed by output column name.

    ``n`` are populations and ``x`` conversions of the control (A) and
    treatment (B) arms. Uplift is B minus A while z is A minus B. The minimum
    detectable effect needs only the control's rate. Callers that have computed
    the two p-values in an earlier step pass them in, which keeps the long tail
    formula from being repeated in every verdict.
    """
    za, zb = settings.z_alpha, settings.z_power
    cr_a, cr_b = rate(x_a, n_a), rate(x_b, n_b)
    ok = rates_valid(cr_a, cr_b)
    d = cr_b - cr_a
    z = F.when(ok, pooled_z(n_a, x_a, n_b, x_b))
    p = two_sided_p(z) if p_value is None else p_value
    se = F.sqrt(F.try_add(F.try_divide(cr_a * (F.lit(1.0) - cr_a), n_a.cast("double")),
                          F.try_divide(cr_b * (F.lit(1.0) - cr_b), n_b.cast("double"))))
    plausible = (cr_a >= 0) & (cr_a <= 1) & F.coalesce(cr_b.between(0, 1), F.lit(True))
    mde = F.when(plausible, F.lit(za + zb) * F.sqrt(
        F.try_divide(F.lit(2.0) * cr_a * (F.lit(1.0) - cr_a), n_a.cast("double"))))
    srm_p = srm_p_value(n_a, n_b) if srm_p is None else srm_p
    return {
        "cr_A": cr_a,
        "cr_B": cr_b,
        "absolute_uplift": d,
        "relative_uplift": F.try_divide(cr_b, cr_a) - F.lit(1.0),
        "ci_low": F.when(ok, d - F.lit(za) * se),
        "ci_high": F.when(ok, d + F.lit(za) * se),
        "mde": mde,
        "underpowered": F.abs(d) < mde,
        "z_stat": z,
        "p_value": p,
        "significant": p < F.lit(settings.alpha),
        "alpha": F.lit(float(settings.alpha)),
        "srm_detected": srm_p < F.lit(settings.srm_threshold),
        "srm_p_value": srm_p,
    }


def cohens_h(cr_a: Column, cr_b: Column) -> Column:
    """Effect size of two proportions: 2 asin(sqrt(pB)) - 2 asin(sqrt(pA))."""
    return F.lit(2.0) * F.asin(F.sqrt(cr_b)) - F.lit(2.0) * F.asin(F.sqrt(cr_a))


def power_at(h: Column, n_a: Column, n_b: Column, alpha: float = 0.05) -> Column:
    """Power of the two-sided test to detect effect size ``h`` with these arm sizes."""
    za = normal_quantile(1 - alpha / 2)
    k = F.abs(h) * F.sqrt(F.try_divide((n_a * n_b).cast("double"), (n_a + n_b).cast("double")))
    return normal_upper_tail(F.lit(za) - k) + normal_upper_tail(F.lit(za) + k)


def bonferroni(p_value: Column, tests: Column) -> Column:
    """min(1, p * m) for m tests."""
    return F.least(F.lit(1.0), p_value * tests)


# -- the same statistics as SQL text, for reference queries run by other engines --
def _horner_sql(x: str, coefficients: tuple[float, ...]) -> str:
    acc = repr(coefficients[0])
    for c in coefficients[1:]:
        acc = f"({acc} * {x} + {c!r})"
    return acc


def upper_tail_sql(x: str) -> str:
    """SQL for Q(x) with x >= 0, the same approximation as :func:`normal_upper_tail`."""
    fraction = f"({x} + 0.65)"
    for k in (4, 3, 2, 1):
        fraction = f"({x} + {k}.0 / {fraction})"
    return (f"(CASE WHEN {x} < {TAIL_SPLIT!r} THEN exp(-{x} * {x} / 2) * "
            f"{_horner_sql(x, TAIL_NUMERATOR)} / {_horner_sql(x, TAIL_DENOMINATOR)} "
            f"WHEN {x} < {TAIL_END!r} THEN exp(-{x} * {x} / 2) / {fraction} / {SQRT_TWO_PI!r} "
            f"WHEN {x} >= {TAIL_END!r} THEN 0.0 END)")


def two_sided_p_sql(z: str) -> str:
    """SQL for 2 Q(|z|)."""
    return f"(2.0 * {upper_tail_sql(f'abs({z})')})"


def two_arm_test_sql(source: str, keys: str, alpha: float = 0.05, power: float = 0.80,
                     srm_threshold: float = SRM_THRESHOLD) -> str:
    """SQL selecting every statistic of the two-arm test from a relation with
    columns ``keys``, ``nA``, ``xA``, ``nB``, ``xB``."""
    za = normal_quantile(1 - alpha / 2)
    zb = normal_quantile(power)
    return f"""
SELECT {keys}, nA, nB, xA, xB, crA, crB,
  crB - crA AS d,
  crB / NULLIF(crA, 0) - 1 AS rel,
  CASE WHEN ok THEN (crB - crA) - {za!r} * sqrt(crA * (1 - crA) / nA + crB * (1 - crB) / nB) END AS ci_low,
  CASE WHEN ok THEN (crB - crA) + {za!r} * sqrt(crA * (1 - crA) / nA + crB * (1 - crB) / nB) END AS ci_high,
  CASE WHEN crA BETWEEN 0 AND 1 AND COALESCE(crB BETWEEN 0 AND 1, TRUE) THEN {za + zb!r} * sqrt(2 * crA * (1 - crA) / nA) END AS mde,
  CASE WHEN ok THEN (crA - crB) / NULLIF(sqrt(q * (1 - q) * (1.0 / nA + 1.0 / nB)), 0) END AS z,
  abs(nA - nB) / NULLIF(sqrt(nA + nB), 0) AS srm_stat,
  {alpha!r}::DOUBLE AS alpha, {srm_threshold!r}::DOUBLE AS srm_threshold
FROM (
  SELECT *, (crA BETWEEN 0 AND 1) AND (crB BETWEEN 0 AND 1) AS ok,
         (xA + xB) / NULLIF(nA + nB, 0) AS q
  FROM (SELECT {keys}, nA, nB, xA, xB,
               xA::DOUBLE / NULLIF(nA, 0) AS crA, xB::DOUBLE / NULLIF(nB, 0) AS crB
        FROM {source}) r0) r1"""


def ab_result_sql(stats: str, date_from: str = "NULL", date_to: str = "NULL") -> str:
    """SQL shaping :func:`two_arm_test_sql` output into the A/B test's columns."""
    p = two_sided_p_sql("z")
    srm = two_sided_p_sql("srm_stat")
    return f"""
SELECT level, nA::BIGINT AS population_A, nB::BIGINT AS population_B,
  xA::BIGINT AS conversions_A, xB::BIGINT AS conversions_B, crA AS cr_A, crB AS cr_B,
  d AS absolute_uplift, rel AS relative_uplift, ci_low, ci_high, mde,
  abs(d) < mde AS underpowered, z AS z_stat, {p} AS p_value, {p} < alpha AS significant,
  alpha, {srm} < srm_threshold AS srm_detected, {srm} AS srm_p_value,
  CAST({date_from} AS DATE) AS date_from, CAST({date_to} AS DATE) AS date_to
FROM ({stats}) st"""
