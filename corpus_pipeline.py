"""From raw documents to token ids: identify languages, drop copies, mix sources, encode."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import bpe, dedup, langid, mixing, simhash
from farelake.session import scratch


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents written in a language that the labelled ones teach."""
    return langid.drop_unidentified(docs, langid.learn(docs.select("text", "lang")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out or repeats documents so that the sources reach their target shares."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each text by its token ids and the text decoded from them."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_languages", identify_languages),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised corpus made from ``documents`` in ``sf_dir``.

    Each stage's result is written to a new folder under the shared one and read again, so a
    lost executor never repeats an earlier stage.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
