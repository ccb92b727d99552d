"""A Merkle tree over the rows of a dataset, and a check of received rows against its root.

Every row is a leaf. The leaves of a source form a tree of three children a node, and the
sources' roots form the tree above them. All rows are proved at once: each task holds a block of
neighbouring leaves, works out the smallest set of nodes that it can't derive itself (the
siblings on the way from the block to the root), fetches these once, derives the nodes that its
leaves share, and reads each leaf's own proof from them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import numbered, small_or_shuffled
from farelake.operators.joins import materialize

FANOUT = 3
# Levels that one task climbs, so it holds at most FANOUT ** LEVELS = 6,561 nodes of a tree.
LEVELS = 8
# The number of the tree over the sources' roots; the sources' own trees count from 0.
TOP = -1
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, level int, pos long, width long, digest string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of ``columns``, each written as its length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_of(parts: Iterator[str] | list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def missing_nodes(first: int, last: int, width: int) -> Iterator[tuple[int, int]]:
    """(level, pos) of all nodes needed beside the leaves ``first`` to ``last`` to derive the root of ``width`` leaves."""
    level = 0
    while width > 1:
        low, high = first - first % FANOUT, min(last - last % FANOUT + FANOUT, width)
        yield from ((level, pos) for pos in (*range(low, first), *range(last + 1, high)))
        first, last, width, level = first // FANOUT, last // FANOUT, -(-width // FANOUT), level + 1


def _climb(nodes: pa.Table, levels: int) -> Iterator[tuple[int, int, int, list[str]]]:
    """(level, first pos, width, digests) of a block of nodes and of each of up to ``levels`` above it."""
    nodes = nodes.sort_by("pos")
    level, first, width = (nodes[c][0].as_py() for c in ("level", "pos", "width"))
    digests = nodes["digest"].to_pylist()
    yield level, first, width, digests
    for _ in range(levels):
        if width == 1:
            return
        digests = [digest_of(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        level, first, width = level + 1, first // FANOUT, -(-width // FANOUT)
        yield level, first, width, digests


def _node_rows(tree: int, levels: list[tuple[int, int, int, list[str]]]) -> pa.Table:
    rows = [(tree, level, first + i, width, d) for level, first, width, digests in levels for i, d in enumerate(digests)]
    types = dict(tree=pa.int64(), level=pa.int32(), pos=pa.int64(), width=pa.int64(), digest=pa.string())
    return pa.table([pa.array(column, t) for column, t in zip(zip(*rows) if rows else [[]] * 5, types.values())], list(types))


def _block(levels: int) -> Column:
    return F.floor(F.col("pos") / FANOUT**levels)


def block_tops(leaves: DataFrame, levels: int) -> DataFrame:
    """The node over each block of leaves; a tree of one block gives its root."""
    climb = lambda nodes: _node_rows(nodes["tree"][0].as_py(), list(_climb(nodes, levels))[-1:])
    return leaves.groupBy("tree", _block(levels)).applyInArrow(climb, NODE)


def with_nodes_above(nodes: DataFrame, level: int, levels: int) -> DataFrame:
    """``nodes``, whole rows of trees at ``level``, with all nodes above them."""
    climb = lambda nodes: _node_rows(nodes["tree"][0].as_py(), list(_climb(nodes, levels))[1:])
    found = highest = materialize(nodes)
    while True:
        rising = highest.where((F.col("level") == level) & (F.col("width") > 1))
        if rising.isEmpty():
            return found
        highest = materialize(rising.groupBy("tree", _block(levels)).applyInArrow(climb, NODE))
        found = found.union(highest)
        level += levels


def _requests(sources: int, size: int):
    """For each block of ``size`` leaves: the coordinates that the block has to fetch."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, block, leaves in zip(*(batch[c].to_pylist() for c in ("tree", "block", "leaves"))):
                last = min((block + 1) * size, leaves) - 1
                rows += [(tree, block, tree, *node) for node in missing_nodes(block * size, last, leaves)]
                rows += [(tree, block, TOP, *node) for node in missing_nodes(tree, tree, sources)]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "block", "of", "level", "pos"])

    return ask


def _derive(known: dict[int, str], fetched: dict[int, dict[int, str]], width: int) -> list[dict[int, str]]:
    """All nodes, level by level up to the root, that follow from ``known`` and ``fetched`` ones."""
    levels = []
    level = 0
    while width > 1:
        known = {**known, **fetched.get(level, {})}
        levels.append(known)
        runs = defaultdict(list)
        for pos in sorted(known):
            runs[pos // FANOUT].append(known[pos])
        known = {parent: digest_of(run) for parent, run in runs.items()}
        width, level = -(-width // FANOUT), level + 1
    return [*levels, known]


def _prove(sources: int):
    """Expands a block's shared nodes into the proof of each leaf, and folds the received leaf with it."""

    def prove(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        tree, width = leaves["tree"][0].as_py(), leaves["width"][0].as_py()
        fetched: dict[bool, dict[int, dict[int, str]]] = {True: defaultdict(dict), False: defaultdict(dict)}
        for of, level, pos, digest in zip(*(nodes[c].to_pylist() for c in ("of", "level", "pos", "digest"))):
            fetched[of == TOP][level][pos] = digest
        own = _derive(dict(zip(leaves["pos"].to_pylist(), leaves["digest"].to_pylist())), fetched[False], width)
        subroot = own[-1][0]
        above = _derive({tree: subroot}, fetched[True], sources)
        root = above[-1][0]
        proofs, folded = [], []
        for start, digest in zip(leaves["pos"].to_pylist(), leaves["received"].to_pylist()):
            siblings = []
            for pos, levels in ((start, own), (tree, above)):
                for level in levels[:-1]:
                    low = pos - pos % FANOUT
                    before = [level[p] for p in range(low, pos)]
                    after = [level[p] for p in range(pos + 1, low + FANOUT) if p in level]
                    siblings += before + after
                    digest = digest_of([*before, digest, *after])
                    pos //= FANOUT
            proofs.append(digest_of(siblings))
            folded.append(digest)
        same = lambda value: pa.array([value] * len(leaves), pa.string())
        return pa.table(
            {
                "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": same(subroot), "root": same(root),
                "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
                "verified": pa.array([f == root for f in folded], pa.bool_()),
            }
        )

    return prove


def verify_rows(
    docs: DataFrame, received: dict[str, str] | None = None, columns: tuple[str, ...] = COLUMNS,
    doc_id: str = "doc_id", source: str = "source", levels: int = LEVELS,
) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    ``received`` maps a column to the one that holds its value as received elsewhere; without
    it rows are checked against themselves. ``leaf`` is the digest of the original ``columns``,
    ``proof_sha256`` that of the leaf's siblings from its level to the root, and ``folded_root``
    the root that follows from the received row and those siblings. ``verified`` tells
    whether it is the true ``root``.

    Sources go in byte order and leaves by ``doc_id``, NULL first in both; rows with equal ids go
    by digest. An empty table gives no rows. A task climbs ``levels`` of a tree at a time.
    """
    received = received or {}
    digests = docs.select(
        docs[source].alias("source"), docs[doc_id].alias("doc_id"),
        row_digest([docs[c] for c in columns]).alias("digest"),
        row_digest([docs[received.get(c, c)] for c in columns]).alias("received"),
    )
    leaves = numbered(materialize(digests), ["source"], ["doc_id"], ("digest", "received")).withColumnRenamed("size", "width")
    names = numbered(leaves.select("source").distinct(), [], ["source"]).select(F.col("source").alias("name"), F.col("pos").alias("tree"))
    names = small_or_shuffled(names)
    sources = names.count()
    leaves = leaves.join(names, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", F.lit(0).alias("level"), "pos", "width", "digest", "doc_id", "received", _block(levels).alias("block")
    )
    leaves = materialize(leaves)

    own = with_nodes_above(block_tops(leaves.select("tree", "level", "pos", "width", "digest"), levels), levels, levels)
    roots = own.where("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("pos"), F.lit(sources).cast("long").alias("width"), "digest")
    nodes = small_or_shuffled(own.union(with_nodes_above(roots, 0, levels)).select(F.col("tree").alias("of"), "level", "pos", "digest"))
    blocks = leaves.groupBy("tree", "block").agg(F.max("width").alias("leaves"))
    asked = blocks.mapInArrow(_requests(sources, FANOUT**levels), "tree long, block long, of long, level int, pos long")
    fetched = asked.join(nodes, ["of", "level", "pos"])
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _prove(sources),
        f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
