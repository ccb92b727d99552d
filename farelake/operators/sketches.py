"""Bounded-memory summaries: approximate quantiles and distinct counts, frequent keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++ precision 14).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(value: Column, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Quantile sketch (Greenwald-Khanna) values at ``quantiles``; mergeable across tasks."""
    return F.percentile_approx(value, quantiles, accuracy)


def approx_distinct(value: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-NULL values."""
    return F.approx_count_distinct(value, rsd)


def heavy_hitters(df: DataFrame, keys: list[str], share: float = 0.01, floor: float = 0.005) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    A one-pass frequent-items summary (at most ``1 / floor`` counters per task) proposes
    every key above ``floor``; only those candidates are then counted exactly, so memory
    stays bounded by the number of candidates, never by the number of distinct keys.
    """
    total = df.count()
    summary = df.select(F.struct(*keys).alias("__key")).stat.freqItems(["__key"], support=floor)
    candidates = summary.select(F.explode("__key_freqItems").alias("__key")).select("__key.*").distinct()
    counted = (
        df.join(F.broadcast(candidates), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("approx_rows"))
    )
    return counted.where(F.col("approx_rows") >= F.lit(share * total))
