"""Cutting a corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import materialize

# Bytes counted for each document besides its text, for its record header.
ROW_OVERHEAD = 16


def shard_at(middle: Column, all_bytes: Column, shards: int) -> Column:
    """The shard, from 0, in whose equal share of ``all_bytes`` the byte ``middle`` / 2 falls.

    Whole numbers are divided, since a decimal quotient near the end can round up to ``shards``.
    """
    return F.call_function("div", middle.cast("decimal(38,0)") * shards, 2 * all_bytes).cast("int")


def balanced_shards(docs: DataFrame, shards: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): documents in id order, cut at equal byte targets.

    A global running total of sizes needs no global sort in one task: the rows are dealt to
    ranges of ids, each range adds up its bytes, and the few range totals give every range its
    starting offset. A document belongs to the shard in whose equal share of all bytes its
    middle byte falls, so each shard misses its target by less than one document. ``slot``
    numbers a shard's documents from 0 without gaps.

    Size is the text's UTF-8 bytes plus 16; a NULL text has none. NULL ids come first; rows with
    equal ids are ordered by checksum and size. Only narrow rows move, never texts. With fewer
    documents than shards some shards stay empty; an empty table gives no rows.
    """
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[doc_id].alias("doc_id"),
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        # Spreads rows that are equal in all of the above over several ranges.
        F.xxhash64(F.monotonically_increasing_id()).alias("tie"),
    )
    order = ["doc_id", "text_crc32", "size", "tie"]
    ranged = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("docs"))).select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    # One row per range of ids: as many as the exchange has partitions.
    numbered = ranged.withColumns(
        {"through": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)), "n": F.row_number().over(within)}
    ).join(F.broadcast(offsets), "part")
    middle = 2 * (F.col("bytes_before") + F.col("through")) - F.col("size")
    placed = materialize(
        numbered.select(
            "doc_id", "size", "text_crc32",
            shard_at(middle, F.col("all_bytes"), shards).alias("shard"),
            (F.col("docs_before") + F.col("n") - 1).alias("position"),
        )
    )
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def corpus_shards(spark, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
