"""Upper-tail probabilities of the F, Student t and hypergeometric distributions.

Spark SQL has no incomplete beta function, so the tail probabilities are computed in a
vectorised pandas UDF that runs after aggregation, on one row per site. The kernel is the
continued fraction of the regularised incomplete beta function I_x(a, b), evaluated with the
modified Lentz method, using the symmetry I_x(a, b) = 1 - I_{1-x}(b, a) so that the fraction
is always evaluated where it converges fast and small tails keep full relative precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15
_MAX_ITER = 400

_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def _log_beta_prefix(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    lg = (_lgamma(a + b) - _lgamma(a) - _lgamma(b)).astype(float)
    return lg + a * np.log(x) + b * np.log1p(-x)


def _beta_cf(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(x.shape, dtype=bool)
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(active, h * d * c, h)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        active &= np.abs(delta - 1.0) > _EPS
        if not active.any():
            break
    return h


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b) for arrays; NaN where an input is NaN or invalid."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(xi.shape)
        if direct.any():
            aa, bb, xx = ai[direct], bi[direct], xi[direct]
            res[direct] = np.exp(_log_beta_prefix(aa, bb, xx)) * _beta_cf(aa, bb, xx) / aa
        flip = ~direct
        if flip.any():
            aa, bb, xx = bi[flip], ai[flip], 1.0 - xi[flip]
            res[flip] = 1.0 - np.exp(_log_beta_prefix(aa, bb, xx)) * _beta_cf(aa, bb, xx) / aa
        out[inner] = res
    return out


def f_upper_tail(f, d1, d2) -> np.ndarray:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom; +inf gives 0."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    f, d1, d2 = np.broadcast_arrays(f, d1, d2)
    out = np.full(f.shape, np.nan)
    valid = ~np.isnan(f) & (d1 > 0) & (d2 > 0) & (f >= 0)
    out[valid & np.isposinf(f)] = 0.0
    fin = valid & np.isfinite(f)
    if fin.any():
        ff, a1, a2 = f[fin], d1[fin], d2[fin]
        x = a2 / (a2 + a1 * ff)
        out[fin] = betainc(a2 / 2.0, a1 / 2.0, x)
    return out


def t_two_sided(t, df) -> np.ndarray:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    t, df = np.broadcast_arrays(t, df)
    out = np.full(t.shape, np.nan)
    valid = ~np.isnan(t) & (df > 0)
    out[valid & np.isinf(t)] = 0.0
    fin = valid & np.isfinite(t)
    if fin.any():
        tt, dd = t[fin], df[fin]
        out[fin] = betainc(dd / 2.0, 0.5, dd / (dd + tt * tt))
    return out


def hypergeometric_tail(found, drawn, marked: int, total: int) -> np.ndarray:
    """P(X >= found) for the marked items among ``drawn`` of ``total`` items, ``marked`` of which are marked."""
    # Logs of factorials, in extended precision: their differences are small against them.
    log_factorial = np.concatenate([[0], np.cumsum(np.log(np.arange(1, total + 1, dtype=np.longdouble)))])
    choose = lambda n, k: log_factorial[n] - log_factorial[k] - log_factorial[n - k]
    out = np.ones(len(found))
    for i, (x, n) in enumerate(zip(found, drawn)):
        if x > max(0, n - (total - marked)):
            hits = np.arange(x, min(n, marked) + 1)
            out[i] = min(1.0, np.exp(choose(marked, hits) + choose(total - marked, n - hits) - choose(total, n)).sum())
    return out


def _as_nullable(values: np.ndarray) -> pd.Series:
    series = pd.Series(values, dtype="float64")
    return series.where(~np.isnan(values), None)


@F.pandas_udf(DoubleType())
def f_pvalue(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Column function: upper-tail F probability, null where undefined."""
    return _as_nullable(f_upper_tail(f.to_numpy(dtype=float, na_value=np.nan),
                                     d1.to_numpy(dtype=float, na_value=np.nan),
                                     d2.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    """Column function: two-sided Student t probability, null where undefined."""
    return _as_nullable(t_two_sided(t.to_numpy(dtype=float, na_value=np.nan),
                                    df.to_numpy(dtype=float, na_value=np.nan)))
