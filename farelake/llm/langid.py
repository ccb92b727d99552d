"""Language identification with one Bloom filter for all languages."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.llm.common import read_table

# Labelled documents learned from for each language, about; chosen evenly by hash.
SAMPLE_DOCS = 500
# Share of a language's sampled documents in which an n-gram must occur to count as its own.
# It bounds the filter: a language has at most (n-grams of a document) / MIN_SHARE of them.
MIN_SHARE = 0.02
PROBES = 3
SLOTS_PER_GRAM = 8
# Letters looked at together, so that a very long text needs no more memory than this many.
CHUNK = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> Iterator[np.ndarray]:
    """One number for each letter of ``text``, made from it and its neighbours in lower case.

    Neighbours that are no letters count as one and the same, the edge of a word.
    """
    for start in range(0, len(text), CHUNK):
        part = text[max(0, start - 1) : start + CHUNK + 1]
        codes = np.frombuffer(part.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        codes = np.concatenate([[np.uint64(0)], np.where(_letters()[codes], codes, 0), [np.uint64(0)]])
        grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
        keep = codes[1:-1] > 0
        keep[0] &= start == 0
        keep[-1] &= start + CHUNK >= len(text)
        yield grams[keep]


class LanguageFilter:
    """A bit-sliced Bloom filter: each slot holds one bit for each language.

    The bitwise and of an n-gram's slots names every language that contains it, in one lookup.
    """

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        size = SLOTS_PER_GRAM * max(1, sum(map(len, grams.values())))
        self.bits = max(10, int(size - 1).bit_length())
        self.slots = np.zeros((1 << self.bits, -(-len(grams) // 8)), np.uint8)
        for n, language in enumerate(self.languages):
            for slot in self._probe(grams[language]):
                self.slots[slot, n // 8] |= 128 >> n % 8
        fill = np.unpackbits(self.slots, axis=1).mean(axis=0)[: len(grams)]
        self.false_hits = fill**PROBES

    def _probe(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)[:PROBES]:
            mixed = (grams ^ (grams >> np.uint64(23))) * np.uint64(factor)
            yield (mixed >> np.uint64(64 - self.bits)).astype(np.intp)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that contains most of the text's n-grams, and their share in it.

        The shares allow for the n-grams that a filter of this fill reports by chance. Ties go
        to the first language by code point.
        """
        hits, total = np.zeros(len(self.languages)), 0
        for grams in trigrams(text or ""):
            first, *others = (self.slots[slot] for slot in self._probe(grams))
            for other in others:
                first &= other
            # Few n-gram masks differ, so with up to eight languages it is enough to count each.
            if first.shape[1] == 1:
                seen = np.bincount(first[:, 0], minlength=256)
                hits += seen @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)[:, : len(hits)]
            else:
                hits += np.unpackbits(first, axis=1).sum(axis=0)[: len(hits)]
            total += len(grams)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        shares = np.clip((hits / total - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageFilter:
    """A filter learned from about ``sample_docs`` distinct texts of each language.

    Copies count once, so that no text outweighs the others. Rows without a label don't count.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang"), F.xxhash64(labelled[text], labelled[lang]).alias("n"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.count_distinct("n").alias("texts")).collect()}
    if not sizes:
        return LanguageFilter({})
    step = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(max(1, n // sample_docs)))])
    sample = rows.where(F.pmod("n", step[F.col("lang")]) == 0).select("text", "lang").distinct()

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for body, language in zip(batch["text"], batch["lang"]):
                own = np.unique(np.concatenate([np.empty(0, np.uint64), *trigrams(body)]))
                yield pd.DataFrame({"lang": language, "gram": np.append(own.view(np.int64), -1)})

    # The number -1 occurs once in each text and so counts them.
    counts = sample.mapInPandas(presence, "lang string, gram long").groupBy("lang", "gram").count()
    texts = counts.where("gram = -1").select("lang", F.col("count").alias("texts"))
    common = counts.join(F.broadcast(texts), "lang").where((F.col("count") >= MIN_SHARE * F.col("texts")) & (F.col("gram") >= 0))
    found = common.select("lang", "gram").toPandas()
    return LanguageFilter({k: g["gram"].to_numpy(np.int64).view(np.uint64) for k, g in found.groupby("lang")})


def predict_language(text: Column, model: LanguageFilter) -> Column:
    """A struct (lang_pred, score) for each text; ``und`` and 0 where it is NULL or has no letter."""

    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by its id's checksum; never one without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    guess = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), model).alias("p"))
    return guess.select("doc_id", "held_out", "p.lang_pred", "p.score")


def drop_unidentified(docs: DataFrame, model: LanguageFilter, text: str = "text", min_score: float = 0.3) -> DataFrame:
    """``docs`` whose language is known: texts without letters or with few n-grams of any language go."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), predict_language(docs[text], model).alias("p"))
    return rows.where((F.col("p.lang_pred") != UNKNOWN) & (F.col("p.score") >= min_score)).select("row.*")
