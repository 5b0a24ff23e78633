"""Normal, chi-square and Student t distribution helpers.

Spark has no ``erf`` or distribution functions, so the normal CDF and its
inverse are written as Column arithmetic (they run inside whole-stage codegen
on every row).  Chi-square and t tails are needed only on the final
one-row-per-test aggregates; they are small Arrow-batched pandas UDFs.

Constants:

* Normal CDF: Hart's double-precision rational approximation (1968), in the
  form published by West (2005), "Better approximations to cumulative normal
  functions"; absolute error below 1e-14.
* Inverse normal CDF: Wichura (1988), algorithm AS 241 (PPND16), relative
  error about 1e-16.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

SQRT_2PI = math.sqrt(2.0 * math.pi)

# Hart / West normal CDF: numerator and denominator coefficients, highest power first.
_CDF_NUM = [
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
]
_CDF_DEN = [
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
]

# AS 241 coefficients, lowest power first: central region (a / b),
# intermediate tail (c / d) and far tail (e / f).
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _horner_high_first(coefs, x):
    acc = coefs[0]
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def _poly_low_first(coefs, x):
    acc = coefs[-1]
    for c in reversed(coefs[:-1]):
        acc = acc * x + c
    return acc


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- Column forms

def normal_pdf(z) -> Column:
    z = _col(z)
    return F.exp(-(z * z) / 2.0) / SQRT_2PI


def normal_cdf(z) -> Column:
    """Standard normal CDF of a double column."""
    z = _col(z).cast("double")
    a = F.abs(z)
    expo = F.exp(-(a * a) / 2.0)
    near = expo * _horner_high_first([_lit(c) for c in _CDF_NUM], a) / _horner_high_first(
        [_lit(c) for c in _CDF_DEN], a)
    far_den = a + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        far_den = a + k / far_den
    far = expo / far_den / SQRT_2PI
    tail = F.when(a > 37.0, _lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(z.isNull(), F.lit(None).cast("double")).when(z > 0, 1.0 - tail).otherwise(tail)


def normal_quantile(p) -> Column:
    """Inverse standard normal CDF (AS 241) of a probability column in (0, 1)."""
    p = _col(p).cast("double")
    return _quantile(p, F.sqrt(-F.log(F.least(p, 1.0 - p))))


def with_normal_quantile(df: DataFrame, p: Column, out: str) -> DataFrame:
    """``df`` with the inverse standard normal CDF of ``p`` in the column ``out``.

    The steps are columns of their own, so the generated code stays within what the JVM compiles.
    """
    steps = df.withColumn("_p", p.cast("double")).withColumn("_tail", F.sqrt(-F.log(F.least(F.col("_p"), 1.0 - F.col("_p")))))
    return steps.withColumn(out, _quantile(F.col("_p"), F.col("_tail"))).drop("_p", "_tail")


def _quantile(p: Column, r_t: Column) -> Column:
    q = p - 0.5
    r_c = 0.180625 - q * q
    central = q * _poly_low_first([_lit(c) for c in _A], r_c) / _poly_low_first(
        [_lit(c) for c in _B], r_c)
    mid_r = r_t - 1.6
    far_r = r_t - 5.0
    mid = _poly_low_first([_lit(c) for c in _C], mid_r) / _poly_low_first([_lit(c) for c in _D], mid_r)
    far = _poly_low_first([_lit(c) for c in _E], far_r) / _poly_low_first([_lit(c) for c in _F], far_r)
    tail = F.when(r_t <= 5.0, mid).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(signed_tail))


# ---------------------------------------------------------------- scalar forms

def normal_cdf_value(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_quantile_value(p: float) -> float:
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _poly_low_first(_A, r) / _poly_low_first(_B, r)
    r = math.sqrt(-math.log(min(p, 1.0 - p)))
    if r <= 5.0:
        r -= 1.6
        val = _poly_low_first(_C, r) / _poly_low_first(_D, r)
    else:
        r -= 5.0
        val = _poly_low_first(_E, r) / _poly_low_first(_F, r)
    return -val if q < 0 else val


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x), by series or continued fraction."""
    if x <= 0:
        return 1.0
    log_pre = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_pre))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_pre) * h


def chi2_sf_value(stat: float | None, dof: float | None) -> float | None:
    """Upper tail of the chi-square distribution."""
    if stat is None or dof is None or dof <= 0 or math.isnan(stat):
        return None
    return _gamma_q(dof / 2.0, stat / 2.0)


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def _beta_inc(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log(1.0 - x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def t_cdf_value(t: float, dof: float) -> float:
    tail = 0.5 * _beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))
    return 1.0 - tail if t > 0 else tail


def t_quantile_value(p: float, dof: float | None) -> float | None:
    """Quantile of Student's t with ``dof`` degrees of freedom, by bisection."""
    if dof is None or dof <= 0:
        return None
    if p == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf_value(lo, dof) > p:
        lo *= 2.0
    while t_cdf_value(hi, dof) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf_value(mid, dof) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


# ---------------------------------------------------------------- UDF forms

# The UDFs below and the pure-Python helpers they call are shipped to the
# Python workers by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@pandas_udf(DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([
        None if (pd.isna(s) or pd.isna(d)) else chi2_sf_value(float(s), float(d))
        for s, d in zip(stat, dof)
    ], dtype="float64")


@pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([
        None if (pd.isna(q) or pd.isna(d)) else t_quantile_value(float(q), float(d))
        for q, d in zip(p, dof)
    ], dtype="float64")


def chi2_sf(stat, dof) -> Column:
    """Chi-square upper tail, for result rows (one per test or group)."""
    return _chi2_sf_udf(_col(stat).cast("double"), _col(dof).cast("double"))


def t_quantile(p, dof) -> Column:
    """Student t quantile, for result rows (one per fitted line)."""
    return _t_quantile_udf(_col(p).cast("double"), _col(dof).cast("double"))
