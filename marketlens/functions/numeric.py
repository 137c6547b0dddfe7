"""Numeric helpers for the dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to two decimals, ties to even, as the panel displays figures.

    The double is scaled by 100, rounded half to even and scaled back, so
    2.675 gives 2.68 and 1.005 gives 1.0.  NULL stays NULL.
    """
    return F.rint(x.cast("double") * F.lit(100.0)) / F.lit(100.0)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
