"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again into equal clusters; each cluster's centroid heads a
posting list. A vector near a border joins several lists. A query finds its nearest centroids
by walking a small in-memory graph of them, keeps the lists whose centroid is not much farther
than the nearest, and compares itself exactly with the vectors on those lists. How far it looks
follows from the recall that some of the queries reach, measured against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.joins import materialize

# Vectors that the clusters are fitted on, at most about; every vector is indexed.
FIT_VECTORS = 50_000
# Vectors of a posting list, about, and the most lists; beyond that lists grow and are read in blocks.
LIST_VECTORS = 256
MAX_LISTS = 4096
# Vectors or queries of one list that are compared together.
BLOCK = 512
# A vector joins every list, up to MAX_COPIES, at most this much farther than its nearest.
BORDER_RATIO = 1.03
MAX_COPIES = 4
# Links of a centroid, and the fewest candidates that a search of their graph keeps.
LINKS = 24
LEAST_BEAM = 64
# A query reads its LEAST_LISTS nearest lists at least.
LEAST_LISTS = 8
# Share of the true neighbours that the lists read must hold, measured on so many queries. The
# margin above 0.9 allows for the error of that sample.
RECALL = 0.95
TRIAL_QUERIES = 256


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Centroids of ``lists`` (a power of two) clusters of ``sample``.

    The sample is halved along its widest spread until there are enough equal parts; a few
    rounds of k-means then tighten them without upsetting the balance much.
    """
    rng = np.random.default_rng(seed)
    parts = [sample]
    while len(parts) < lists:
        halves = []
        for part in parts:
            axis = rng.standard_normal(part.shape[1])
            centred = part - part.mean(axis=0)
            for _ in range(8):  # power iteration towards the main axis
                axis = centred.T @ (centred @ axis)
                axis /= np.linalg.norm(axis) or 1.0
            order = np.argsort(centred @ axis, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        parts = halves
    centroids = np.array([p.mean(axis=0) for p in parts])
    for _ in range(6):
        nearest = np.concatenate([distances(sample[i : i + 4096], centroids).argmin(axis=1) for i in range(0, len(sample), 4096)])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centroids[used] = np.add.reduceat(sample[order], starts) / np.diff([*starts, len(sample)])[:, None]
    return centroids


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` to all rows of ``b``, fast rather than exact."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class CentroidGraph:
    """Centroids linked to their nearest ones and to a few distant ones, searched best first."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        rows = [np.argsort(distances(centroids[i : i + 256], centroids), axis=1)[:, 1 : LINKS + 1] for i in range(0, n, 256)]
        distant = np.random.default_rng(1).integers(n, size=(n, 4))
        self.links = np.hstack([np.vstack(rows), distant])

    def search(self, query: np.ndarray, beam: int = LEAST_BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` centroids nearest to ``query`` that a walk finds, and their distances, nearest first.

        Where the walk would visit much of the graph anyway, looking at every centroid is faster.
        """
        if 8 * beam >= len(self.centroids):
            near = np.linalg.norm(self.centroids - query, axis=1)
            order = np.argsort(near, kind="stable")[:beam]
            return order, near[order]
        found = np.unique(np.linspace(0, len(self.centroids) - 1, 8).astype(int))
        near = np.linalg.norm(self.centroids[found] - query, axis=1)
        expanded: set[int] = set()
        while True:
            order = np.argsort(near, kind="stable")[:beam]
            found, near = found[order], near[order]
            step = [c for c in found.tolist() if c not in expanded][:4]
            if not step:
                return found, near
            expanded.update(step)
            new = np.setdiff1d(self.links[step].ravel(), found)
            found = np.concatenate([found, new])
            near = np.concatenate([near, np.linalg.norm(self.centroids[new] - query, axis=1)])


def lists_of(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the list of every copy of ``vectors`` in the posting lists."""
    near = np.sqrt(distances(vectors, centroids))
    best = np.argsort(near, axis=1, kind="stable")[:, :MAX_COPIES]
    reach = np.take_along_axis(near, best, 1)
    row, copy = np.nonzero(reach <= BORDER_RATIO * reach[:, :1])
    return row, best[row, copy]


def true_neighbours(entries: DataFrame, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """The up to ``k`` vectors of ``entries`` nearest to each of ``queries`` and unequal to it, by brute force."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty((0, queries.shape[1])))] * len(queries)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            for start in range(0, len(vectors), 4096):
                part = vectors[start : start + 4096]
                for i, score in enumerate(distances(queries, part)):
                    rows = np.argpartition(score, k)[: k + 1] if len(score) > k + 1 else np.arange(len(score))
                    score, near = np.append(best[i][0], score[rows]), np.vstack([best[i][1], part[rows]])
                    order = np.argsort(score, kind="stable")[: k + 1]
                    best[i] = score[order], near[order]
        for i, (score, near) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(score), pa.int32()), pa.array(score), pa.array(list(near), pa.list_(pa.float64()))], names=["query", "score", "vector"])

    place = F.row_number().over(Window.partitionBy("query").orderBy("score"))
    found = entries.select("vector").mapInArrow(nearest, "query int, score double, vector array<double>")
    found = found.withColumn("place", place).where(F.col("place") <= k + 1).orderBy("query", "place").toArrow()
    owner, vectors = found["query"].to_numpy(), _matrix(found["vector"].combine_chunks())
    return [near[(near != query).any(axis=1)][:k] for i, query in enumerate(queries) for near in [vectors[owner == i]]]


def search_width(graph: CentroidGraph, queries: np.ndarray, neighbours: list[np.ndarray], recall: float = RECALL) -> tuple[int, float]:
    """The beam and the pruning ratio with which ``queries`` find the share ``recall`` of their true ``neighbours``.

    Lists whose centroid is farther than the ratio times the nearest one's distance aren't read.
    """
    homes = [lists_of(near, graph.centroids) for near in neighbours]
    beam = LEAST_BEAM
    while True:
        needed = [np.empty(0)]
        for query, near, (row, home) in zip(queries, neighbours, homes):
            found, reach = graph.search(query, beam)
            ratio = np.full(len(graph.centroids), np.inf)
            ratio[found] = reach / (reach[0] or 1.0)
            least = np.full(len(near), np.inf)
            np.minimum.at(least, row, ratio[home])
            needed.append(least)
        ratios = np.sort(np.concatenate(needed))
        widest = ratios[int(np.ceil(recall * len(ratios))) - 1] if len(ratios) else 1.0
        if np.isfinite(widest) or beam >= len(graph.centroids):
            return beam, float(widest) * (1 + 1e-9)
        beam *= 2


def valid_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows that can take part: finite, not all zero, and of the usual length."""
    rows = table.select(table[vec_id].alias("vec_id"), table[vector].cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vector") == (usual[0]["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest vectors of ``table`` for each of ``queries``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller vec_id. Rows
    with a query's own id are no candidates for it; an id that repeats counts once, with its
    nearest vector. Vectors that are NULL, zero, not finite or of an unusual length take no part,
    nor do rows without an id. Equal vectors share an entry of the index with their ``k + 1``
    smallest ids, the only ones that can rank, so copies don't make lists longer.
    """
    rows = valid_vectors(table, vec_id, vector)
    entry = Window.partitionBy("vector").orderBy("vec_id")
    entries = rows.distinct().withColumn("n", F.row_number().over(entry)).where(F.col("n") <= k + 1)
    entries = materialize(entries.groupBy("vector").agg(F.collect_list("vec_id").alias("ids")))
    askers = valid_vectors(queries, vec_id, vector)
    # Queries with equal vectors are searched once, under the smallest of their ids.
    asked = askers.groupBy("vector").agg(F.min("vec_id").alias("query"))
    n = entries.count()
    lists = 1 << min(max(0, (n // LIST_VECTORS).bit_length() - 1), MAX_LISTS.bit_length() - 1)
    chosen = entries.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(max(1, n // FIT_VECTORS))) == 0)
    sample = chosen.toArrow()["vector"].combine_chunks() if n else pa.array([], pa.list_(pa.float64()))
    if not len(sample):
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = CentroidGraph(balanced_centroids(_matrix(sample), min(lists, 1 << len(sample).bit_length() - 1)))
    asked = materialize(asked)
    trial = asked.select("vector").orderBy(F.xxhash64("vector")).limit(TRIAL_QUERIES).toArrow()["vector"].combine_chunks()
    trial = _matrix(trial) if len(trial) else np.empty((0, graph.centroids.shape[1]))
    beam, ratio = search_width(graph, trial, true_neighbours(entries, trial, k) if len(trial) else [])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, lists = lists_of(_matrix(batch["vector"]), graph.centroids)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(lists, pa.int32())], names=["vector", "ids", "list"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, lists = [], []
            for i, query in enumerate(_matrix(batch["vector"])):
                found, near = graph.search(query, beam)
                keep = found[(near <= ratio * (near[0] or 1.0)) | (np.arange(len(near)) < LEAST_LISTS)]
                row += [i] * len(keep)
                lists += keep.tolist()
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row, pa.int64())).columns, pa.array(lists, pa.int32())], names=["vector", "query", "list"])

    def blocks(listed: DataFrame, name: str, *columns: str) -> DataFrame:
        """``listed`` packed into rows of about BLOCK vectors of one list."""
        listed = materialize(listed)
        sizes = listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
        part = F.pmod(F.xxhash64("vector"), "parts")
        # One row for each list, MAX_LISTS at most.
        packed = listed.join(F.broadcast(sizes), "list").groupBy("list", part.alias("part"))
        return packed.agg(F.collect_list(F.struct(*columns)).alias(name)).drop("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, other in zip(batch["asked"], batch["posted"]):
                queries, vectors = _matrix(own.values.field("vector")), _matrix(other.values.field("vector"))
                asking, ids = own.values.field("query"), other.values.field("ids")
                # Enough entries to fill k places even if the query's own is among them.
                top = min(k + 1, len(vectors))
                for i, query in enumerate(queries):
                    score = np.sqrt(((vectors - query) ** 2).sum(axis=1))
                    # Every entry as near as the last place's, so that ties are settled by id.
                    rows = np.flatnonzero(score <= np.partition(score, top - 1)[top - 1])
                    near = ids.take(pa.array(rows))
                    flat = near.flatten()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([asking[i].as_py()] * len(flat), pa.int64()), flat, pa.array(np.repeat(score[rows], near.value_lengths()))],
                        names=["query", "vec_id", "score"],
                    )

    vectors = T.ArrayType(T.DoubleType())
    of = lambda name, kind: T.StructType([T.StructField("vector", vectors), T.StructField(name, kind), T.StructField("list", T.IntegerType())])
    routed = asked.mapInArrow(route, of("query", T.LongType()))
    posted = blocks(entries.mapInArrow(post, of("ids", T.ArrayType(T.LongType()))), "posted", "vector", "ids")
    pairs = blocks(routed, "asked", "vector", "query").join(posted, "list").select("asked", "posted")
    found = pairs.mapInArrow(compare, "query long, vec_id long, score double")
    # A border vector is found on several lists.
    found = found.groupBy("query", "vec_id").agg(F.min("score").alias("score"))
    names = askers.join(asked, "vector").select("query", F.col("vec_id").alias("query_id")).distinct()
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    short = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).alias("rank")
    ranked = short.join(names, "query").where("vec_id <> query_id").select("query_id", place, "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 100 = 0"))
