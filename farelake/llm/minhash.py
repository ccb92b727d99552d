"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Circulant MinHash draws all coordinates of a signature from two permutations: the first
scatters a document's shingles over a ring of slots, the second ranks the slots, and
coordinate ``k`` is the least rank after shifting the ring by ``k``. A shift only moves a
window over the table of ranks, so all coordinates of a shingle are one contiguous slice of it.

Bands of the signature give buckets of candidates. Pairs within a bucket are never all listed.
First each member is compared with two of its bucket only, which joins most of a large
group of near copies. Then only members that are still in different components are compared, within
the task that holds their bucket. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import read_table, small_or_shuffled
from farelake.llm.components import component_roots
from farelake.operators.joins import materialize

# Slots of the ring. Two shingles of one document rarely share a slot.
SLOTS = 1 << 20
# With 40 bands of 8 coordinates, a pair of similarity 0.85 shares no bucket about 3 times in a million.
BANDS, ROWS = 40, 8
COORDINATES = BANDS * ROWS
# Least share of equal coordinates for a pair to be confirmed; five standard deviations below 0.85.
MIN_AGREEMENT = 0.85 - 5 * (0.85 * 0.15 / COORDINATES) ** 0.5
# Members of a bucket compared with all others at once.
BLOCK = 512
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingles(text: bytes | None, words: int = 3) -> np.ndarray:
    """The sorted distinct shingles of UTF-8 ``text`` as 64-bit hashes; A-Z count as lower case.

    A text with fewer than ``words`` words is one shingle; one without words, or NULL, has none.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    total = len(tokens) - width + 1
    mixed = np.full(total, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + total]) * MIX[k % len(MIX)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@cache
def rank_windows() -> np.ndarray:
    """Row ``s`` holds the ranks of slot ``s`` in all coordinates: the second permutation, shifted."""
    ranks = np.random.default_rng(11).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: COORDINATES - 1]]), COORDINATES)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle hashes."""
    # An odd factor permutes the 64-bit numbers; their leading bits name the slot.
    slots = (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - (SLOTS.bit_length() - 1))
    least = np.full(COORDINATES, SLOTS, np.uint32)
    for start in range(0, len(slots), 1024):
        np.minimum(least, rank_windows()[slots[start : start + 1024].astype(np.int64)].min(axis=0), out=least)
    return least


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each (row_key, doc_id, text) its set's size, id, bucket of each band and short signature."""
    for batch in batches:
        sizes, sets, buckets, sketches = [], [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py())
            sizes.append(len(found))
            sets.append(_signed(xxhash.xxh3_64_intdigest(found.tobytes())) if len(found) else None)
            ranks = signature(found)
            bands = ranks.reshape(BANDS, ROWS)
            buckets.append([_signed(xxhash.xxh3_64_intdigest(b.tobytes(), k)) for k, b in enumerate(bands)] if len(found) else [])
            sketches.append(ranks.astype(np.uint8).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["row_key", "doc_id", "n_shingles", "set_id", "buckets", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose full sets have at least ``percent`` % of their union in common."""
    # ``b`` may be the same for many pairs, so it is joined while they are narrow.
    both = pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = both.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _links_within(percent: int):
    """Compares the members of one bucket that are in different components, a few at a time."""

    def compare(members: pa.Table) -> pa.Table:
        roots = members["root"].to_numpy()
        members, roots = members.take(np.argsort(roots, kind="stable")), np.sort(roots)
        ids, bucket = members["set_id"].to_numpy(), members["bucket"][0].as_py()
        marks = np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint8).reshape(len(ids), COORDINATES)
        buckets = np.array(members["buckets"].to_pylist(), np.int64)
        sets = [found.values.to_numpy() for found in members["shingles"]]
        links = []
        # Each component is compared with those after it.
        later = np.searchsorted(roots, roots, side="right")
        for i in range(len(ids)):
            for start in range(later[i], len(ids), BLOCK):
                others = slice(start, start + BLOCK)
                alike = (marks[others] == marks[i]).mean(axis=1) >= MIN_AGREEMENT
                # A pair that shares several buckets is compared in the first of them.
                first = (buckets[others] == buckets[i]).argmax(axis=1)
                for j in start + np.flatnonzero(alike & (buckets[i][first] == bucket)):
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        links.append((ids[i], ids[j]))
        return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return compare


def similar_sets(sketches: DataFrame, full_sets, percent: int) -> DataFrame:
    """(node, root) for the distinct sets in ``sketches`` that are linked with another one.

    ``full_sets`` gives (set_id, shingles) for a table of set_ids.
    """
    members = sketches.select("set_id", F.explode("buckets").alias("bucket"))
    ends = members.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    ends = small_or_shuffled(ends)
    shared = materialize(members.join(ends, "bucket"))
    sets = materialize(full_sets(shared.select("set_id").distinct()))
    first = shared.select(F.col("set_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b").distinct()
    links = materialize(confirmed(first, sets, percent))
    roots = component_roots(links).withColumnRenamed("node", "set_id")

    # What is still apart within a bucket.
    placed = shared.select("bucket", "set_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    placed = materialize(placed)
    apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    known = sets.join(sketches.select("set_id", "sketch", "buckets"), "set_id")
    open_buckets = placed.join(small_or_shuffled(apart), "bucket").join(known, "set_id")
    more = open_buckets.groupBy("bucket").applyInArrow(_links_within(percent), "a long, b long")
    return component_roots(links.union(materialize(more)))


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): every document with the first one that it resembles.

    Documents are linked if their sets of distinct three-word shingles have at least ``percent`` %
    (85 or more) of their union in common. ``component_id`` is the smallest doc_id reachable over links, the
    document's own included, and ``kept`` tells whether it is the document's own. Documents with
    equal sets are compared once. Texts without words, NULL and empty ones have no shingles and no
    links. NULL ids don't count as smallest; a component without any other id has NULL.
    """
    if not 85 <= percent <= 100:
        raise ValueError("percent must be between 85 and 100")
    body = docs[text].cast("binary")
    rows = docs.select(F.xxhash64(docs[doc_id], body).alias("row_key"), docs[doc_id].alias("doc_id"), body.alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row_key long, doc_id {id_type}, n_shingles long, set_id long, buckets array<long>, sketch binary"
    marks = materialize(rows.mapInArrow(_sketches, schema))
    distinct = materialize(
        marks.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"),
            F.any_value("buckets").alias("buckets"), F.any_value("sketch").alias("sketch"),
        )
    )

    def full_sets(wanted: DataFrame) -> DataFrame:
        chosen = small_or_shuffled(distinct.join(wanted, "set_id").select("set_id", "row_key"))
        found = rows.join(chosen, "row_key").select("set_id", "text").mapInArrow(_full_sets, "set_id long, shingles array<long>")
        # Rows equal in id and text were all found.
        return found.groupBy("set_id").agg(F.any_value("shingles").alias("shingles"))

    roots = similar_sets(distinct, full_sets, percent).withColumnRenamed("node", "set_id")
    linked = distinct.select("set_id", "first", "copies").join(roots, "set_id", "left").where("copies > 1 OR root IS NOT NULL")
    linked = materialize(linked.withColumn("root", F.coalesce("root", "set_id")))
    smallest = small_or_shuffled(linked.groupBy("root").agg(F.min("first").alias("component_id")))
    components = small_or_shuffled(linked.join(smallest, "root").select("set_id", "component_id", F.lit(True).alias("linked")))
    component: Column = F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("doc_id"))
    return marks.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def resembling_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the smallest id among those that share 85 % of its shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
