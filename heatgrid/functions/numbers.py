"""Numeric helpers matching the rounding and printing rules of the alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col) -> Column:
    """True for a finite double; false for NaN and infinities; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_tenth_half_up(col) -> Column:
    """Round to one decimal with halves upward: floor(x * 10 + 0.5) / 10.

    28.04 gives 28.0 and -2.25 gives -2.2 (Spark's ``round`` gives -2.3).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * 10 + F.lit(0.5)).cast("double") / F.lit(10.0)


def shortest_text(col) -> Column:
    """A double written as the shortest decimal: 31.0 prints as ``31``.

    Integral values in the exact long range are printed without a fraction;
    everything else uses Spark's shortest round-trip text.
    """
    c = F.col(col) if isinstance(col, str) else col
    integral = is_finite(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(integral, c.cast("long").cast("string")) \
        .otherwise(c.cast("string"))
