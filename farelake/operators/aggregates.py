"""Grouped measures used across the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(c: str) -> Column:
    """Arithmetic mean as DOUBLE from the exact sum (decimal sums stay exact until the end)."""
    return F.sum(c).cast("double") / F.count(c)


def percent_where(cond: Column) -> Column:
    """Share of a group's rows meeting ``cond``, on a 0-100 scale; NULL counts as a miss."""
    hits = F.count_if(F.coalesce(cond, F.lit(False)))
    return F.lit(100.0) * hits / F.count(F.lit(1))
