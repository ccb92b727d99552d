"""The trie of conversation beginnings: who shares which turns, and what sharing them saves.

Every distinct beginning of a conversation is a node. Totals over subtrees are found by
time-forward processing: nodes are sorted deepest level first, and each sends its totals to its
parent through a priority queue that spills to disk, so a node finds its children's totals
at the head of the queue. Whole subtrees of a bounded size are dealt to shards and settled there; then
the totals of the shards' roots, added up by parent, settle the few nodes above them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import numbered, small_or_shuffled
from farelake.operators.joins import materialize

# A subtree in which more turns than this were logged is divided among shards.
SHARD_TURNS = 100_000
# Messages that a queue holds in memory.
QUEUE_ROWS = 500_000
# conv_ids joined to one text before hashing.
ID_RANGE = 10_000
ROOT = "root"


class SpillingQueue:
    """Messages by ascending key; when ``limit`` are in memory they move to a sorted temporary file."""

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.recent, self.spilled, self.runs = limit, [], [], 0

    def put(self, *message) -> None:
        heappush(self.recent, message)
        if len(self.recent) >= self.limit:
            run = TemporaryFile()
            for m in sorted(self.recent):
                pickle.dump(m, run)
            run.seek(0)
            self.recent = []
            self.runs += 1
            self._next_of(run, self.runs)

    def _next_of(self, run, number: int) -> None:
        try:
            heappush(self.spilled, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def take(self, key) -> Iterator[tuple]:
        """Removes the messages with ``key``, which is the least one."""
        while self.recent and self.recent[0][0] == key:
            yield heappop(self.recent)
        while self.spilled and self.spilled[0][0][0] == key:
            message, number, run = heappop(self.spilled)
            self._next_of(run, number)
            yield message


def _settle(limit: int):
    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Totals of nodes that come deepest level first, then by key."""
        queue = SpillingQueue(limit)
        for batch in batches:
            totals = []
            rows = zip(*(batch[c].tolist() for c in ("depth", "node", "parent", "top", "own_saving", "n_children", "n_leaves", "saved_tokens")))
            for depth, node, parent, top, saving, children, leaves, saved in rows:
                for _, more_leaves, more_saved in queue.take((-depth, node)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves, saved = leaves or 1, saved + saving
                totals.append((children, leaves, saved))
                if not top:
                    queue.put((1 - depth, parent), leaves, saved)
            batch[["n_children", "n_leaves", "saved_tokens"]] = pd.DataFrame(totals, batch.index, dtype="int64")
            yield batch

    return settle


def _hash_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined ``ids``, whose parts come in order."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"]):
            if name == node:
                digest.update(b",")
            else:
                done.append((node, digest.hexdigest()))
                node, digest = name, sha256()
            digest.update(ids.encode())
        yield pd.DataFrame([d for d in done if d[0] is not None], columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def member_hashes(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): the hash of a node's ids in ascending order.

    Ids are joined within ranges of ID_RANGE numbers first, so a node where a third of all
    conversations end sends few rows to the task that hashes them.
    """
    parts = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return ordered.mapInPandas(_hash_members, "node string, ends_sha256 string")


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words, left): each turn with the names of the beginnings that it ends and continues.

    A name is two 64-bit sums, without carry, of hashes of all turns so far and their places.
    Long conversations are summed in parts.
    """
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    rows = turns.select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), role.alias("role"), text.alias("text"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
    ).where("conv_id IS NOT NULL")
    placed = numbered(rows, ["conv_id"], ["turn"], ("role", "text"), ["conv_id", "words", "a", "b"])
    placed = placed.withColumns({"a": F.xxhash64("pos", "a"), "b": F.xxhash64("pos", "b")})
    so_far = Window.partitionBy("conv_id", "part").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    summed = materialize(placed.withColumns({"sum_a": F.bit_xor("a").over(so_far), "sum_b": F.bit_xor("b").over(so_far)}))
    # Only conversations that lie across the edge of a part need the sums of their earlier parts.
    across = summed.groupBy("conv_id", "part").agg(
        F.min("pos").alias("from"), F.max("size").alias("size"), F.count(F.lit(1)).alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    ).where("n < size")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = across.select(
        "conv_id", "part", F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("before_a"), F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("before_b")
    )
    whole = summed.join(small_or_shuffled(before), ["conv_id", "part"], "left")
    sums = {c: F.col(f"sum_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in ("a", "b")}
    name = lambda depth, a, b: F.concat_ws(".", depth.cast("string"), F.hex(a), F.hex(b))
    parent = name(F.col("pos"), sums["a"].bitwiseXOR(F.col("a")), sums["b"].bitwiseXOR(F.col("b")))
    return whole.select(
        "conv_id", (F.col("pos") + 1).cast("long").alias("depth"), name(F.col("pos") + 1, sums["a"], sums["b"]).alias("node"),
        F.when(F.col("pos") == 0, F.lit(ROOT)).otherwise(parent).alias("parent"), "words", (F.col("size") - F.col("pos")).alias("left"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id: the smallest conversation that begins so; depth: its number of turns; parent_conv_id:
    conv_id of the beginning one turn shorter; n_convs: conversations that begin so; n_children:
    distinct continuations by one turn; n_leaves: beginnings below, or itself, that nothing continues;
    saved_tokens: words that needn't be stored again if each turn below is kept once;
    ends_sha256: SHA-256 of the comma-joined ids of the conversations that end here.

    The root has depth 0. ``conversations`` may name further conv_ids, without any turn. Turns go
    by number, NULL first, then by role and text; repeated rows are turns of their own. A NULL
    role or text counts as empty; rows without conv_id are left out. Without any conversation
    there are no rows.
    """
    rows = materialize(beginnings(turns))
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
    ids = materialize(ids)
    turnless = ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    nodes = materialize(
        rows.groupBy("node").agg(
            F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"), ((F.count(F.lit(1)) - 1) * F.any_value("words")).alias("own_saving"), F.sum("left").alias("turns"),
        )
    )
    # Few nodes have so many turns below them. Each path leaves them once, at the root of its shard.
    high = small_or_shuffled(nodes.where(F.col("turns") > shard_turns).select("node"))
    passed = rows.join(high, "node", "left_semi").groupBy("conv_id").agg(F.max("depth").alias("passed"))
    entries = rows.select("conv_id", "depth", "node").join(small_or_shuffled(passed), "conv_id", "left")
    entries = entries.where(F.col("depth") == F.coalesce("passed", F.lit(0)) + 1).select("conv_id", F.col("node").alias("entry"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    below = nodes.where(F.col("turns") <= shard_turns).join(entries, "conv_id")
    below = below.select("node", "parent", "depth", "conv_id", "n_convs", "own_saving", (F.col("node") == F.col("entry")).alias("top"), *zero, "entry")
    shards = max(1, -(-rows.count() // shard_turns))
    schema = "node string, parent string, depth long, conv_id long, n_convs long, own_saving long, top boolean, n_children long, n_leaves long, saved_tokens long"
    dealt = below.repartition(shards, "entry").sortWithinPartitions(F.desc("depth"), "node").drop("entry")
    settled = materialize(dealt.mapInPandas(_settle(queue_rows), schema))

    sent = settled.where("top").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit("").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("own_saving"))
    above = nodes.where(F.col("turns") > shard_turns).select(*root.columns).union(root).join(sent, "node", "left").withColumn("top", F.col("depth") == 0)
    above = above.fillna(0, ["n_children", "n_leaves", "saved_tokens"]).select(*settled.columns)
    # These nodes each have over ``shard_turns`` turns below them, so one task can take them all.
    highest = above.repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInPandas(_settle(queue_rows), schema)
    trie = materialize(settled.union(highest))

    ends = rows.where("left = 1").select("node", "conv_id").union(turnless.select(F.lit(ROOT), "conv_id"))
    parents = trie.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(parents, "parent", "left").join(member_hashes(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
