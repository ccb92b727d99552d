"""Mixing the sources of a corpus to target weights, spread evenly over output shards.

Each source is cut into blocks of documents in a random but repeatable order. A source gives
whole passes over its blocks plus the leading blocks of one more pass, as many as its target
asks for. A splitting tree then divides these block quotas among the output shards: at each
node the blocks of the right half are a multivariate-hypergeometric draw from the node's, so
every shard gets an equal number of blocks and a fair random share of each source. Shards
draw disjoint ranges of each source's permuted blocks and shuffle their documents locally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.common import small_or_shuffled
from farelake.operators.joins import materialize

# Weights given to the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# No source and no document is repeated more often than this.
MAX_REPEATS = 3
# Words of a block, on average, and of an output shard, at most about.
BLOCK_WORDS = 200_000
SHARD_WORDS = 4_000_000
# Most blocks of a corpus, about. Larger corpora have longer blocks, so that one task can order a source's blocks.
MAX_BLOCKS = 2_000_000
# A document with more than this share of a block's words is a block of its own.
LONG_SHARE = 1 / 8


@F.pandas_udf(T.LongType())
def count_words(texts: pd.Series) -> pd.Series:
    """Runs of characters other than ASCII white space in UTF-8 texts; 0 for NULL."""
    return texts.map(lambda t: 0 if t is None else len(t.split())).astype("int64")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size): the words each source should give.

    Sources in code-point order, NULL last, take the weights in turn and share all words by
    weight. No target exceeds ``max_repeats`` times its source; what is above goes to the
    others by weight. That fixed point fills sources in the order of capacity per weight: a
    source is full exactly if it would be when sharing what the sources before it left.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), "source")
    w = F.element_at(F.array(*[F.lit(x) for x in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("w", w).withColumn("cap", F.col("source_size") * max_repeats)
    filling = Window.orderBy(F.col("cap") / F.col("w"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = ranked.withColumns(
        {
            "words_left": F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(filling), F.lit(0)),
            "weight_left": F.sum("w").over(every) - F.coalesce(F.sum("w").over(filling), F.lit(0)),
        }
    )
    full = F.col("cap").cast("double") * F.col("weight_left") <= F.col("w") * F.col("words_left")
    # What is left for each unit of weight is highest at the first source that isn't full.
    level = F.max(F.when(~full, F.col("words_left") / F.col("weight_left"))).over(every)
    return left.withColumns({"full": full, "level": level}).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("cap").cast("double")).otherwise(F.col("w") * F.col("level")).alias("target"),
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_no, shard, blocks) from (source_no, blocks): each source's blocks dealt to ``shards``.

    ``shards`` is a power of two. Level by level, each node of the tree gives half of its blocks
    to its right child, drawn without replacement across all sources.
    """

    def halve(node: pd.DataFrame) -> pd.DataFrame:
        node = node.sort_values("source_no", ignore_index=True)
        blocks = node["blocks"].to_numpy()
        shard = int(node["shard"][0])
        total = int(blocks.sum())
        rng = np.random.default_rng([seed, int(node["depth"][0]), shard])
        # An odd block goes to either side, so that no shard is favoured.
        take = total // 2 + (total % 2) * int(rng.integers(2))
        right = rng.multivariate_hypergeometric(blocks, take, method="marginals")
        children = [node.assign(shard=2 * shard, blocks=blocks - right), node.assign(shard=2 * shard + 1, blocks=right)]
        return pd.concat(children).query("blocks > 0")

    level = quotas.select("source_no", F.lit(0).alias("shard"), F.col("blocks").cast("long"), F.lit(0).alias("depth"))
    for depth in range(shards.bit_length() - 1):
        level = level.withColumn("depth", F.lit(depth)).groupBy("shard").applyInPandas(halve, level.schema)
    return level.drop("depth")


def _unit(seed: int, *columns: Column) -> Column:
    """A repeatable number in [0, 1) for the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def choose_long(sizes: np.ndarray, wanted: float, short_words: float, rng: np.random.Generator) -> np.ndarray:
    """Which long documents a source's last pass takes, so that the short ones can fill the rest of ``wanted``.

    Each is taken about as likely as a short one; more only if the short ones don't suffice.
    """
    taken, words = np.zeros(len(sizes), bool), 0.0
    share = wanted * sizes.sum() / (sizes.sum() + short_words)
    for i, (size, luck) in enumerate(zip(sizes, rng.random(len(sizes)))):
        if words + luck * size < share and words + size <= wanted:
            taken[i], words = True, words + size
    for i in np.flatnonzero(~taken):
        if words + short_words < wanted and words + sizes[i] <= wanted:
            taken[i], words = True, words + sizes[i]
    if words + short_words < wanted and not taken.all():
        least = min(np.flatnonzero(~taken), key=lambda i: sizes[i])
        taken[least] = words + sizes[least] - wanted < wanted - words - short_words
    return taken


def fill_gap(sizes: np.ndarray, wanted: float) -> tuple[int, list[int]]:
    """How many leading documents fit into ``wanted`` words, and which later ones fill what they leave."""
    through = np.cumsum(sizes)
    lead = int(np.searchsorted(through, wanted, side="right"))
    gap = wanted - (through[lead - 1] if lead else 0)
    more, left = [], []
    for i in lead + np.argsort(-sizes[lead:], kind="stable"):
        if 0 < sizes[i] <= gap:
            more.append(int(i))
            gap -= sizes[i]
        elif sizes[i]:
            left.append(int(i))
    # One that overshoots is better if it misses by less.
    if left and sizes[left[-1]] < 2 * gap:
        more.append(left[-1])
    return lead, more


def plan_mix(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source",
    shards: int | None = None, seed: int = 7, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """(row, size, source_size, target, places): every document and where the mix puts its copies.

    ``row`` holds the document's own columns, so that none can clash. ``places`` lists a
    (shard, order) for each copy taken, at most three; it is empty for a document left out. A
    source's taken words miss its target by less than one document, and a long one that doesn't fit
    is passed over. ``shards``, a power of two, follows from the number of words unless given, and
    blocks are longer than ``block_words`` where there would be over two million. NULL
    is a source of its own; a NULL text has no words. Rows equal in id and text are taken together. The same rows
    give the same mix, however they are stored.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source].alias("source"),
        count_words(docs[text].cast("binary")).alias("size"),
        _unit(seed, docs[doc_id], F.xxhash64(docs[text])).alias("u"),
    )
    # The texts are read twice: for these narrow rows, from which the mix is planned, and at the end.
    narrow = materialize(rows.drop("row"))
    sizes = materialize(narrow.groupBy("source").agg(F.sum("size").alias("source_size")))
    total = int(sizes.agg(F.sum("source_size")).first()[0] or 0)
    block_words = max(block_words, total // MAX_BLOCKS)
    if shards is None:
        shards = 1 << (total // max(SHARD_WORDS, 20 * block_words)).bit_length()
    targets = source_targets(sizes).withColumns(
        {
            "source_no": F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")),
            "cuts": F.ceil(F.col("source_size") / block_words),
        }
    )
    targets = small_or_shuffled(targets)

    def in_blocks(rows: DataFrame) -> DataFrame:
        joined = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        return joined.withColumn(
            "block",
            F.when(F.col("size") > block_words * LONG_SHARE, -1 - (F.col("u") * float(1 << 53)).cast("long"))
            .otherwise(F.floor(F.col("u") * F.greatest("cuts", F.lit(1)))),
        )

    blocked = in_blocks(narrow)

    # What each source's last pass takes: first long documents, then blocks, then single documents.
    key = ["source_no", "block"]
    blocks = materialize(blocked.groupBy("source_no", "block", "source_size", "target").agg(F.sum("size").alias("words")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    short = F.sum(F.when(F.col("block") >= 0, F.col("words")).otherwise(0)).over(Window.partitionBy("source_no"))
    blocks = blocks.withColumns({"passes": passes, "short_words": short})
    blocks = blocks.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))

    def long_ones(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        rng = np.random.default_rng([seed, int(rows["source_no"][0])])
        taken = choose_long(rows["words"].to_numpy(float), float(rows["rest"][0]), float(rows["short_words"][0]), rng)
        return rows[["source_no", "block"]].assign(taken=taken)

    chosen = blocks.where("block < 0").groupBy("source_no").applyInPandas(long_ones, "source_no int, block long, taken boolean")
    used = F.when(F.coalesce("taken", F.lit(True)), F.col("words")).otherwise(0)
    # Long documents come first, as their blocks are negative.
    ordered = Window.partitionBy("source_no").orderBy("block")
    blocks = blocks.join(chosen, key, "left").withColumn("used", used).withColumns(
        {
            "wanted": F.col("rest") - F.coalesce(F.sum("used").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "previous": F.coalesce(F.lag("used").over(ordered), F.lit(0)),
        }
    )
    blocks = materialize(blocks)
    # The block that doesn't fit, and the next one for more documents to choose from.
    edge = blocks.where("block >= 0 AND wanted < words AND wanted + previous > 0").select(*key, "wanted")

    def last_ones(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "u"], ignore_index=True)
        lead, more = fill_gap(rows["size"].to_numpy(float), float(rows["wanted"].max()))
        cuts = rows[:lead].groupby("block")["u"].max()
        more = rows.iloc[more].groupby("block")["u"].apply(list)
        out = [(rows["source_no"][0], b, cuts.get(b, -1.0), more.get(b, [])) for b in rows["block"].unique()]
        return pd.DataFrame(out, columns=["source_no", "block", "cut", "more"])

    ends = (
        blocked.select("source_no", "block", "u", "size")
        .join(F.broadcast(materialize(edge)), key)
        .groupBy(*key, "wanted", "u")
        .agg(F.sum("size").alias("size"))
        .groupBy("source_no")
        .applyInPandas(last_ones, "source_no int, block long, cut double, more array<double>")
    )
    whole = F.coalesce("taken", F.col("wanted") >= F.col("words"))
    units = (
        blocks.join(ends, key, "left")
        .withColumn("cut", F.when(whole, 1.0).otherwise(F.coalesce("cut", F.lit(-1.0))))
        .withColumn("more", F.coalesce("more", F.array().cast("array<double>")))
        .select(*key, "cut", "more", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int"))).alias("pass"), "passes")
        .withColumn("cut", F.when(F.col("pass") < F.col("passes"), 1.0).otherwise(F.col("cut")))
        .where("cut >= 0 OR size(more) > 0")
    )
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "pass", "block")
    units = materialize(units.withColumn("n", F.row_number().over(permuted)))

    quotas = materialize(units.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks")))
    dealt = materialize(split_quotas(quotas, shards, seed))
    through = Window.partitionBy("source_no").orderBy("shard")
    ranges = dealt.withColumn("last", F.sum("blocks").over(through)).select(
        "source_no", "shard", "last", (F.col("last") - F.col("blocks")).alias("first")
    )
    drawn = units.join(ranges, "source_no").where((F.col("n") > F.col("first")) & (F.col("n") <= F.col("last")))
    drawn = small_or_shuffled(
        drawn.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "cut", "more"))).alias("draws"))
    )
    taken = lambda d: (F.col("u") <= d["cut"]) | F.array_contains(d["more"], F.col("u"))
    order = lambda d: _unit(seed + 1, F.col("u"), d["pass"])
    places = F.transform(
        F.filter(F.coalesce("draws", F.array()), taken),
        lambda d: F.struct(d["shard"].alias("shard"), order(d).alias("order")),
    )
    return in_blocks(rows).join(drawn, key, "left").select("row", "size", "source_size", "target", places.alias("places"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``docs``' columns, repeated documents as often as taken, shard by shard.

    Each output partition holds whole shards, each in its own random order.
    """
    placed = plan_mix(docs, **options).select("row", F.explode("places").alias("place"))
    dealt = placed.repartition("place.shard").sortWithinPartitions("place.shard", "place.order")
    return dealt.select("row.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"))
    return plan.select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.size("places") * F.col("size")).cast("long").alias("taken"), F.col("places.shard").alias("shards"),
    )
