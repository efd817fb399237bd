"""Arithmetic in which null is the only missing value: NaN, infinity and division by zero all become null."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above all numbers), and null for null input."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, epsilon: float = 1e-8
) -> Column:
    """Compute ``numerator / (denominator + epsilon)``, so that a zero denominator still yields a number."""
    return finite_or_null(
        F.try_divide(finite_or_null(numerator), finite_or_null(denominator) + epsilon)
    )


def log1p(value: ColumnOrName) -> Column:
    """Compute ``ln(1 + value)`` to reduce skew in long-tailed values. Returns null at or below -1."""
    return F.log(1 + finite_or_null(value))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The result stays exact beyond 2**53."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def fraction_to_count(count: ColumnOrName, fraction: float) -> Column:
    """Round ``count * fraction`` half up, using integer arithmetic so that 10% of 25 is always 3."""
    ratio = Fraction(fraction).limit_denominator(10_000)
    return integer_divide(
        as_column(count) * (2 * ratio.numerator) + ratio.denominator,
        2 * ratio.denominator,
    )
