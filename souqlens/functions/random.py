"""Seeded random draws that depend only on a seed, a tag and a row key.

`rand(seed)` changes with the partitioning; these draws do not. The uniform is
`(h + 0.5) / 2^52`, where `h` is the first 13 hexadecimal digits of the MD5 digest of the
text `seed:tag:key`. Other distributions are built from uniforms by inverse CDF or
Box-Muller, each with its own tag, so draws are independent and reproducible on any
cluster and in any SQL engine that has MD5.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)
_NULL_MARK = "\\N"
_SEP = "\u001f"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def row_key(*cols) -> Column:
    """Text key of several columns; NULL and text are told apart."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit(_NULL_MARK)) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws(_SEP, *parts)


def uniform_of_text(text) -> Column:
    """Uniform in (0, 1) from the MD5 digest of `text`."""
    h = F.conv(F.substring(F.md5(_c(text)), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_52)


def uniform(seed: int, tag: str, key) -> Column:
    """Uniform in (0, 1) for the row key `key` (a column or text column)."""
    return uniform_of_text(F.concat(F.lit(f"{seed}:{tag}:"), _c(key)))


def uniform_between(seed: int, tag: str, key, lo: float, hi: float) -> Column:
    return F.lit(lo) + uniform(seed, tag, key) * F.lit(hi - lo)


def constant_uniform(seed: int, tag: str, lo: float = 0.0, hi: float = 1.0) -> float:
    """A once-per-table draw, such as a defect rate, evaluated on the driver."""
    import hashlib

    h = int(hashlib.md5(f"{seed}:{tag}".encode()).hexdigest()[:13], 16)
    return lo + (h + 0.5) / _TWO_52 * (hi - lo)


def integer_between(seed: int, tag: str, key, lo: int, hi: int) -> Column:
    """Uniform integer from lo to hi, both inclusive."""
    u = uniform(seed, tag, key)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def bernoulli(seed: int, tag: str, key, p) -> Column:
    return uniform(seed, tag, key) < (p if isinstance(p, Column) else F.lit(float(p)))


def categorical(seed: int, tag: str, key, values: Sequence, weights: Sequence[float] | None = None) -> Column:
    """One of `values`, uniformly or with the given weights."""
    u = uniform(seed, tag, key)
    n = len(values)
    if weights is None:
        weights = [1.0 / n] * n
    total = float(sum(weights))
    expr = None
    cum = 0.0
    for value, w in zip(values[:-1], weights[:-1]):
        cum += w / total
        expr = F.when(u < F.lit(cum), F.lit(value)) if expr is None else expr.when(u < F.lit(cum), F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def normal(seed: int, tag: str, key, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by Box-Muller from two independent uniforms."""
    u1 = uniform(seed, tag + "#1", key)
    u2 = uniform(seed, tag + "#2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def lognormal(seed: int, tag: str, key, mu: float, sigma: float) -> Column:
    return F.exp(normal(seed, tag, key, mu, sigma))


def poisson(seed: int, tag: str, key, lam: float) -> Column:
    """Poisson draw by inverse CDF; the CDF table stops where it reaches 1 − 1e-15."""
    u = uniform(seed, tag, key)
    cdf = []
    term = math.exp(-lam)
    acc = term
    k = 0
    while acc < 1 - 1e-15 and k < 1000:
        cdf.append(acc)
        k += 1
        term *= lam / k
        acc += term
    count = F.lit(0)
    for bound in cdf:
        count = count + (u > F.lit(bound)).cast("int")
    return count
