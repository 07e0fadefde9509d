"""Money expressions: decimal amounts to millions, guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0


def to_millions(amount: Column) -> Column:
    """Exact decimal currency amount to a double in millions.

    The decimal is summed exactly first; converting once at the end keeps the
    result independent of partitioning and summation order.
    """
    return amount.cast("double") / F.lit(MILLION)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
