"""Exact-size stratified sampling that stays balanced when one stratum is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import attach

# Number of equal-width buckets of the random key used to find each stratum's cut.
SAMPLE_BUCKETS = 1 << 16


def stratified_sample(
    df: DataFrame, keys: list[str], fraction: float, seed: int, buckets: int = SAMPLE_BUCKETS
) -> DataFrame:
    """Exactly max(1, round(fraction * n)) rows of every stratum of n rows, uniformly, without replacement.

    Each row draws a seeded uniform key; the sample is each stratum's rows with the smallest
    keys. The cut is found from a histogram of the keys over ``buckets`` equal buckets per
    stratum (a small aggregate), so only the rows of one boundary bucket per stratum are
    ever sorted. Repeated input rows are separate candidates. The keys are hashes of the
    rows, so the same seed gives the same sample however the rows are stored or split.
    """
    cols = list(df.columns)
    # Equal rows are numbered, so that each copy draws for itself.
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    rows = copies.select(*cols, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy"))
    drawn = rows.select(*cols, (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "__copy", *cols), 11) / F.lit(float(1 << 53))).alias("__r")).withColumn(
        "__b", F.least(F.floor(F.col("__r") * buckets).cast("int"), F.lit(buckets - 1))
    )
    hist = drawn.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__c"))
    per_key = Window.partitionBy(*keys)
    upto = per_key.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = hist.select(
        *keys,
        "__b",
        "__c",
        F.sum("__c").over(upto).alias("__cum"),
        F.greatest(F.lit(1), F.round(F.sum("__c").over(per_key) * F.lit(fraction))).cast("long").alias("__k"),
    )
    cuts = (
        sized.where(F.col("__cum") >= F.col("__k"))
        .groupBy(*keys)
        .agg(F.min(F.struct("__b", "__cum", "__c", "__k")).alias("__cut"))
        .select(
            *keys,
            F.col("__cut.__b").alias("__cut_b"),
            (F.col("__cut.__k") - (F.col("__cut.__cum") - F.col("__cut.__c"))).alias("__need"),
        )
    )
    marked = attach(drawn, cuts, keys).where(F.col("__b") <= F.col("__cut_b"))
    inside = marked.where(F.col("__b") < F.col("__cut_b")).select(*cols)
    boundary = marked.where(F.col("__b") == F.col("__cut_b"))
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy("__r", *cols))
    edge = boundary.withColumn("__rn", rn).where(F.col("__rn") <= F.col("__need")).select(*cols)
    return inside.unionByName(edge)
