"""Group statistics on rows, running totals, ranks and row numbers, shaped for skewed keys.

A window partitioned by a hot key (one origin may hold a large share of all rows) runs in
one task. These operators aggregate first and work on the small aggregated table
wherever the result allows it, and split row-level running totals into ordered blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import attach


def running_total_over_groups(
    grouped: DataFrame, keys: list[str], order: list[str], value: str, out: str
) -> DataFrame:
    """Cumulative sum of ``value`` over rows already aggregated to one per (keys, order).

    RANGE frame up to the current row; run on aggregated rows, each partition holds one
    key's groups only.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return grouped.withColumn(out, F.sum(value).over(w))


def running_total(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    blocks: dict[str, Column],
    null_keys: bool = True,
) -> DataFrame:
    """Row-level cumulative sum of ``value`` per ``keys`` over ``order``; ties share a total.

    Equal to ``sum(value).over(Window.partitionBy(keys).orderBy(order))`` with the default
    RANGE frame. ``blocks`` are block columns whose values never decrease along ``order``
    (for example the leading order column and a band of the second). Rows are summed within
    (keys, block) partitions, and each block adds the total of all earlier blocks of its
    key, taken from a small per-block table. A hot key is thus spread over many tasks.
    With ``null_keys=False`` (keys and blocks never NULL) the block totals join back on
    plain equality, reusing the window's partitioning when the table is too large to
    broadcast.
    """
    block_names = list(blocks)
    with_blocks = df.withColumns(blocks)
    totals = with_blocks.groupBy(*keys, *block_names).agg(F.sum(value).alias("__block_sum"))
    earlier = (
        Window.partitionBy(*keys).orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, *block_names, F.coalesce(F.sum("__block_sum").over(earlier), F.lit(0)).alias("__offset")
    )
    inner_order = [c for c in order if c not in block_names] or order
    w = (
        Window.partitionBy(*keys, *block_names)
        .orderBy(*inner_order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = with_blocks.withColumn("__local", F.sum(value).over(w))
    joined = attach(local, offsets, keys + block_names, null_safe=null_keys)
    return joined.withColumn(out, F.col("__offset") + F.col("__local")).drop("__offset", "__local", *block_names)


def rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Rank with gaps, highest ``value`` first, over a small aggregated table."""
    return df.withColumn(out, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def row_rank_by_group_value(groups: DataFrame, value: str, weight: str, out: str) -> DataFrame:
    """1 + the total ``weight`` of groups whose ``value`` is strictly lower, per group.

    Ranking every row by its group's value is equivalent to ranking the groups weighted by
    their row counts, so only one row per group is sorted.
    """
    upto = Window.orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tied = Window.partitionBy(value)
    lower = F.sum(weight).over(upto) - F.sum(weight).over(tied)
    return groups.withColumn(out, (lower + 1).cast("int"))
