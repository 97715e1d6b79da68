"""Exact money arithmetic on top of double-typed sources.

Money columns arrive as doubles. Summing doubles drifts (``0.1 + 0.2``), so
every money sum is taken over decimals with six fractional digits and only
the final, rounded figure becomes a double again. Spark rounds decimals half
up, which is the shop's rounding rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row precision for money: 12 integer and 6 fractional digits.
EXACT_TYPE = "decimal(18,6)"


def exact(col) -> Column:
    """A money value as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT_TYPE)


def exact_sum(col) -> Column:
    """Exact sum of a money column (null when every value is null)."""
    return F.sum(exact(col))


def money(col, scale: int = 2) -> Column:
    """Round an exact value half up and hand it out as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast("double")


def money_sum(col, scale: int = 2) -> Column:
    """Exact sum rounded half up to ``scale`` decimals, as a double."""
    return money(exact_sum(col), scale)


def money_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Exact quotient rounded half up; null when the denominator is 0 or null."""
    return money(F.try_divide(numerator, denominator.cast("decimal(20,0)")), scale)
