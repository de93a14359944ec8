"""Exact money arithmetic.

Amounts arrive as doubles with a fixed number of decimals. Summing doubles and then rounding
to cents goes wrong on ties (1.005 may be stored as 1.00499...), so sums run over DECIMAL
values of the given scale: the sum is exact and ``round`` on a decimal rounds half away from
zero. Decimal sums stay on Spark's long-backed fast path while they fit 18 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: str | Column, scale: int = 2) -> Column:
    """The value as DECIMAL(18, scale); the cast rounds finer inputs half up."""
    return _col(c).cast(DecimalType(18, scale))


def exact_sum(c: str | Column, scale: int = 2) -> Column:
    """Exact decimal sum of the non-NULL values; NULL when there are none."""
    return F.sum(as_decimal(c, scale))


def round_half_up(c: str | Column, digits: int = 2) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")


def sum_half_up(c: str | Column, scale: int = 2, digits: int = 2) -> Column:
    """Sum of the non-NULL values, rounded half away from zero; NULL when there are none."""
    return round_half_up(exact_sum(c, scale), digits)


def mean_half_up(c: str | Column, scale: int = 2, digits: int = 2) -> Column:
    """Mean of the non-NULL values from an exact sum, rounded half away from zero."""
    c = _col(c)
    return round_half_up(F.try_divide(exact_sum(c, scale), F.count(c)), digits)


def share_pct_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    return round_half_up(F.try_divide(part * F.lit(100), whole), digits)
