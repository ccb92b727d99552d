"""Shared steps of the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.joins import attach, fits_broadcast, materialize


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL counts as empty.

    Pure ASCII texts take Spark's faster ``lower``, which does the same to them.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def small_or_shuffled(side: DataFrame) -> DataFrame:
    """Materialise ``side`` and mark it for broadcast only if its measured size allows that."""
    side = materialize(side)
    return F.broadcast(side) if fits_broadcast(side) else side


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def numbered(rows: DataFrame, group: list[str], order: list[str], ties: tuple[str, ...] = (), keep: list[str] | None = None) -> DataFrame:
    """``rows`` with ``part``, ``pos`` (from 0 along ``order`` within ``group``) and ``size`` (the group's rows).

    Rows are dealt to ranges of (group, order) and sorted there, ``ties`` last, so a group that
    holds a third of all rows spreads over many tasks. Each range numbers its own rows, and the
    few rows per range and group say how many came before. ``part`` names the range. Only the
    columns ``keep`` stay, all by default. NULL comes first.
    """
    ranged = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order, *ties)
    # The number's upper bits are the partition's, its lower 33 bits count the partition's rows.
    marked = materialize(ranged.select(*(keep or rows.columns), F.monotonically_increasing_id().alias("at")))
    marked = marked.withColumn("part", F.shiftright("at", 33))
    every = Window.partitionBy(*group)
    before = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = marked.groupBy(*group, "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    parts = parts.select(
        *group, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(every).alias("size")
    )
    placed = attach(marked, parts, [*group, "part"])
    return placed.withColumn("pos", F.col("at") + F.col("shift")).drop("at", "shift")
