"""Sums of money held as doubles.

A sum of doubles depends on the order in which partitions are added, so the same query can return different last
digits on different clusters. Amounts are whole cents almost always: such a value is added as a 64-bit count of
cents, which is exact, cheap and order-independent. The rare value that is not a whole number of cents is added
as a decimal (exact to 12 places, much slower per value). What a decimal cannot hold, being very large, very small or not
finite, is added as a double, so it carries through to the total as it would in a plain sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,12)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_parts(c: str | Column) -> tuple[Column, Column, Column]:
    """Aggregates: (whole cents as bigint, other values as decimal, those that a decimal cannot hold as double).

    Each part is null when no value falls in it. Parts of several groups can be added up again (a running
    total over days, say) before they are combined with ``combine_parts``.
    """
    c = _col(c)
    finite = ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    scaled = F.rint(c * 100)
    whole_cents = finite & (scaled / 100 == c) & (F.abs(scaled) < F.lit(2.0 ** 53))
    exact = F.when(finite & ~whole_cents, c.try_cast(EXACT))
    held = whole_cents | F.coalesce(exact != 0, F.lit(False))
    return (F.sum(F.when(whole_cents, scaled.cast("bigint"))), F.sum(F.when(held, exact)), F.sum(F.when(~held, c)))


def combine_parts(cents: Column, rest: Column, not_finite: Column) -> Column:
    """The double total of the three parts; null when all three are null."""
    total = (F.coalesce(cents.cast("double") / 100, F.lit(0.0)) + F.coalesce(rest.cast("double"), F.lit(0.0))
             + F.coalesce(not_finite, F.lit(0.0)))
    return F.when(cents.isNull() & rest.isNull() & not_finite.isNull(), F.lit(None).cast("double")).otherwise(total)


def exact_sum(c: str | Column) -> Column:
    """Aggregate: the sum of the non-null values, partition-independent; null when there are none."""
    return combine_parts(*money_parts(c))


def exact_mean(c: str | Column) -> Column:
    """Aggregate: the exact sum divided by the number of non-null values."""
    c = _col(c)
    return exact_sum(c) / F.count(c)
