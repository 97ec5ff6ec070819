"""Numeric helpers as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)


def normal_pdf(x: Column, mean: Column, sigma: Column) -> Column:
    """Density of the normal distribution with the given mean and standard deviation."""
    z = (x - mean) / sigma
    return F.exp(F.lit(-0.5) * z * z) / (sigma * F.lit(SQRT_2PI))


def wrapped_gaussian(x: Column, mean: Column, sigma: Column, period: Column) -> Column:
    """Normal density wrapped once on each side of a period: N(x - p) + N(x) + N(x + p)."""
    return (
        normal_pdf(x - period, mean, sigma)
        + normal_pdf(x, mean, sigma)
        + normal_pdf(x + period, mean, sigma)
    )


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def round_half_away(x: Column, scale: int = 0) -> Column:
    """Round halves away from zero (Spark's round() does this for decimals and doubles)."""
    return F.round(x, scale)
