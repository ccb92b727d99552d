"""Rendering logged conversations as training text, without snapshots of unfinished ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import materialize


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, snapshots): conversations that no other one continues, and how many were equal.

    Loggers that save a chat after every answer leave many conversations that are the beginning
    of a longer one. A rolling hash over the turns so far names every beginning; a conversation
    whose last hash is the hash of a proper beginning elsewhere is dropped. Of equal
    conversations the one with the smallest id stays.
    """
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.select("conv_id", "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = hashed.withColumns({"n": F.row_number().over(order), "last": F.lead(F.lit(1)).over(order).isNull()})
    # Sums of position-dependent hashes: 128 bits that are updated, not recomputed, at each turn.
    rolling = [F.sum(F.xxhash64("n", h).cast("decimal(20,0)")).over(order.rowsBetween(Window.unboundedPreceding, 0)) for h in ("a", "b")]
    prefixes = materialize(placed.select("conv_id", "n", "last", rolling[0].alias("h1"), rolling[1].alias("h2")))
    key = ["n", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("snapshots"))
    return whole.join(prefixes.where("NOT last").select(*key).distinct(), key, "left_anti").select("conv_id", "snapshots")


def format_chats(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, snapshots, text): each maximal conversation as one text.

    A turn is written as ``<|role|>``, a line break, its text and ``<|end|>``. Turns go by their
    number, NULL first; those with equal numbers by role and text; repeated rows count once.
    A missing role reads ``unknown``; a missing text is empty. The characters ``<|`` inside a
    text are parted, so that it can't imitate a marker. Rows without conv_id belong to no
    conversation and are left out.
    """
    turns = conversations.select(*[conversations[c].alias(c) for c in ("conv_id", "turn", "role", "text")])
    turns = turns.where("conv_id IS NOT NULL").distinct()
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[<|>]", "")
    body = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|"), role, F.lit("|>\n"), body, F.lit("<|end|>\n"))
    kept = materialize(maximal_conversations(turns))
    grouped = turns.join(kept, "conv_id").groupBy("conv_id", "snapshots")
    lines = grouped.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), "role", "text", line.alias("line")))).alias("lines"))
    return lines.select("conv_id", F.size("lines").alias("turns"), "snapshots", F.array_join("lines.line", "").alias("text"))


def formatted_conversations(spark, data_dir: str) -> DataFrame:
    """Every maximal logged conversation as training text."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
