"""Column expressions shared by the operators: scores, seeded randomness, maths."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def truncated_score(col: str | Column) -> Column:
    """Score as an int, truncated toward zero: partial credit 0.75 becomes 0.

    Booleans map to 1 and 0, and text ``true``/``false`` is accepted too.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        c.try_cast("double").cast("int"),
        F.when(F.lower(c.cast("string")) == "true", F.lit(1)).when(F.lower(c.cast("string")) == "false", F.lit(0)),
    )


def seeded_hash(seed: int, stage: str, *cols: str | Column) -> Column:
    """A 64-bit hash of (seed, stage, cols): a reproducible random order key."""
    parts = [F.lit(int(seed)), F.lit(stage)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts)


def seeded_uniform(seed: int, stage: str, *cols: str | Column) -> Column:
    """A reproducible uniform draw in [0, 1) derived from ``seeded_hash``."""
    return (seeded_hash(seed, stage, *cols).bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def seeded_normal(seed: int, stage: str, *cols: str | Column) -> Column:
    """A reproducible standard normal draw (Box-Muller on two seeded uniforms)."""
    u1 = seeded_uniform(seed, stage + ":u1", *cols)
    u2 = seeded_uniform(seed, stage + ":u2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def sigmoid(col: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))


def bround_count(fraction: float, n: Column) -> Column:
    """round_half_even(fraction * n) as an int: the exact size of a per-group draw.

    The fraction is taken as the nearest one with a denominator up to 10,000 and
    the count is worked out in whole numbers, so that exact halves are ties.
    """
    exact = Fraction(fraction).limit_denominator(10_000)
    product = n.cast("long") * exact.numerator
    down = F.floor(product / exact.denominator).cast("long")
    twice = (product - down * exact.denominator) * 2
    up = (twice > exact.denominator) | ((twice == exact.denominator) & (down % 2 == 1))
    return down + up.cast("long")
