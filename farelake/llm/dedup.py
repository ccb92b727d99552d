"""Exact de-duplication that shuffles only rows whose text may occur more than once.

Two passes over the corpus share a Bloom filter. The first pass counts 64-bit text hashes
(eight bytes a row, combined before the exchange) and sets the filter's bits for every hash
seen twice. The second pass tests each row against that filter: a miss proves the text is
unique, so the row passes straight through; a hit sends it to the exact comparison, where
texts are equal when their SHA-256 is. False hits only cost a shuffle of that row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import ascii_lower, small_or_shuffled
from farelake.operators.joins import materialize

# Bits of one filter block: what bitmap_construct_agg packs into one 4 KiB value.
BLOCK_BITS = 32_768
# Filter bits for each repeated hash; with three bits set for each, about 1 in 200 unique rows hits.
BITS_PER_HASH = 16
# Most blocks of a filter, 256 MiB. Beyond it the filter only gets less selective.
MAX_BLOCKS = 65_536


def _coarse_hash(text: Column) -> Column:
    """A hash that equal texts share whatever their case; cheaper than the exact normal form."""
    return F.xxhash64(F.lower(F.coalesce(text, F.lit(""))))


def _probe_bits(key: Column) -> list[Column]:
    """Three bit positions within a block, from separate bits of the hash."""
    return [F.shiftrightunsigned(key, n).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("long") for n in (0, 15, 30)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key, 45), F.lit(blocks)).cast("int")


def repeat_filter(hashes: DataFrame) -> tuple[DataFrame, int]:
    """(block, bits) of a Bloom filter over the values of column ``hash`` that occur twice or more.

    The filter has 16 bits for each such value and at most 256 MiB, so it may be broadcast.
    """
    repeated = materialize(hashes.groupBy("hash").count().where("count > 1").select("hash"))
    blocks = min(MAX_BLOCKS, max(1, -(-repeated.count() * BITS_PER_HASH // BLOCK_BITS)))
    bits = (
        repeated.select(_block(F.col("hash"), blocks).alias("block"), F.explode(F.array(*_probe_bits(F.col("hash")))).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    return materialize(bits), blocks


def _hit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def flag_possible_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, maybe): every row of ``docs`` as a struct, and whether its text may occur again."""
    key = _coarse_hash(docs[text])
    bits, blocks = repeat_filter(docs.select(key.alias("hash")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("hash"))
    tested = rows.join(F.broadcast(bits), _block(F.col("hash"), blocks) == F.col("block"), "left")
    hits = [_hit(F.col("bits"), p) for p in _probe_bits(F.col("hash"))]
    return tested.select("row", F.coalesce(hits[0] & hits[1] & hits[2], F.lit(False)).alias("maybe"))


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL equals the empty text. Of equal
    texts the row with the largest ``doc_id`` stays (NULL is smallest); of rows that repeat that
    id exactly one stays. Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    flagged = flag_possible_repeats(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")), "text")
    rows = flagged.select(
        F.col("row.doc_id").alias("doc_id"), F.sha2(ascii_lower(F.col("row.text")), 256).alias("text_sha256"), "maybe"
    )
    unique = rows.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    # Materialised so that both uses below see the same row numbers.
    suspects = materialize(
        rows.where("maybe").select("doc_id", "text_sha256", F.monotonically_increasing_id().alias("n"))
    )
    groups = small_or_shuffled(
        suspects.groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "n")).alias("winner"), F.count(F.lit(1)).alias("group_size"))
    )
    marked = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("n") == F.col("winner.n")).alias("kept"), "text_sha256"
    )
    return unique.unionByName(marked)


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each distinct text, chosen as in :func:`mark_copies`.

    Each task first reduces its own copies to one row, so a text that fills a third of the
    corpus sends one row per task to the final comparison.
    """
    flagged = flag_possible_repeats(docs, text)
    row = F.col("row")
    kept = (
        flagged.where("maybe")
        .groupBy(F.sha2(ascii_lower(row[text]), 256).alias("key"))
        .agg(F.max_by(row, F.struct(row[doc_id], F.xxhash64(row))).alias("row"))
    )
    return flagged.where(~F.col("maybe")).select("row.*").unionByName(kept.select("row.*"))


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


EXACT_COPIES_SQL = f"""
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
