"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.common import small_or_shuffled
from farelake.llm.components import component_roots
from farelake.operators.joins import materialize

# Shingles hashed at once, so that a very long text needs no more memory than this many.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of UTF-8 ``text``: a bit is 1 if set in over half of the shingles' hashes.

    A-Z count as lower case. A text with fewer than ``words`` words is one shingle; one without
    words, or NULL, has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), seed)
    total = len(tokens) - words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = tokens[start : start + CHUNK + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


@F.pandas_udf(T.LongType())
def simhash(texts: pd.Series) -> pd.Series:
    """:func:`fingerprint` of three-word shingles as a signed long."""
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


HALF_BITS = 32
MAX_BITS = 3


def close_pairs(fingerprints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for all pairs of distinct values of column ``fp`` that differ in at most ``bits`` <= 3 bits.

    Each fingerprint is mapped to the numbers of set bits in its segments. The Manhattan distance
    of two such vectors never exceeds the bits in which the fingerprints differ, so within three
    bits one half of the vectors is at most one apart: the halves are equal, or one has one more
    bit in a single segment. Both cases are equality joins on grid cells. Segments are one bit
    wide: wider ones save few rows, but put hundreds of times more unlike fingerprints into a
    cell. Pairs found so are verified on the fingerprints themselves.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be between 0 and 3")
    halves = F.array(F.col("fp").bitwiseAND(F.lit((1 << HALF_BITS) - 1)), F.shiftrightunsigned("fp", HALF_BITS))
    cells = fingerprints.select("fp", F.posexplode(halves).alias("half", "cell"))
    steps = F.array(*[F.lit(1 << k).cast("long") for k in range(HALF_BITS)])
    gains = F.transform(F.filter(steps, lambda s: F.col("cell").bitwiseAND(s) == 0), lambda s: F.col("cell") + s)
    reach = cells.select(F.col("fp").alias("a"), "half", F.col("cell").alias("own"), F.explode(F.concat(F.array("cell"), gains)).alias("cell"))
    found = reach.join(cells.withColumnRenamed("fp", "b"), ["half", "cell"])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    return found.where(near & ((F.col("own") != F.col("cell")) | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id, row_hash): documents linked by fingerprints within three bits.

    ``component_id`` is the smallest doc_id reachable over such links, the document's own
    included; NULL ids don't count, so it is NULL where a component has no other. Equal
    fingerprints are linked once, however many documents share them. Texts without words have
    fingerprint 0. ``row_hash`` covers all columns of ``docs`` and names a row whose id repeats.
    """
    marks = materialize(
        docs.select(
            docs[doc_id].alias("doc_id"), simhash(docs[text].cast("binary")).alias("fp"),
            F.xxhash64(*[docs[c] for c in docs.columns]).alias("row_hash"),
        )
    )
    firsts = materialize(marks.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = component_roots(close_pairs(firsts.select("fp")))
    linked = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    linked = materialize(linked)
    smallest = small_or_shuffled(linked.groupBy("root").agg(F.min("first").alias("component_id")))
    components = small_or_shuffled(linked.join(smallest, "root").select("fp", "component_id"))
    return marks.join(components, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "row_hash"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with only the first document, by ``doc_id``, of each group of near duplicates.

    Of different rows with that id one stays; rows equal in every column stay or go together.
    """
    groups = near_duplicate_groups(docs, text, doc_id)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")
    # Groups without any id share no component_id; their fingerprint tells them apart.
    key = [F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("fp"), "fingerprint"))]
    first = groups.groupBy(*[k.alias("key") for k in key]).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = small_or_shuffled(first)
    others = groups.join(first, key[0] == first["key"]).where(order != F.col("first"))
    others = small_or_shuffled(others.select(F.col("row_hash").alias("other")).distinct())
    hashed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(*[docs[c] for c in docs.columns]).alias("hash"))
    return hashed.join(others, F.col("hash") == F.col("other"), "left_anti").select("row.*")


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")
