"""Finding credentials in texts, with a random forest that removes false positives."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.joins import materialize

# Anything long enough to be a key: letters, digits and the symbols of Base64, URLs and paths.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=.\-]{16,}")
# A value of any length and symbols, quoted or not, after an assignment or a word for a credential.
# It is only looked at, so that values within a quoted value are found too.
NAMED = re.compile(
    r"""(?:(?<=[\w"'`\])])[ \t]{0,3}(?::=|=>|[:=])"""
    r"""|(?i:pass(?:word|wd|phrase|code|wort)?|pwd|pin|secret|token|key|credentials?|kennwort|schlüssel|contraseña|clave|mot de passe)(?:[ \t]+(?:is|ist|est|es)\b)?(?=[ \t]))"""
    r"""[ \t]{0,3}(?=(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|["'`]?([^\s"'`:=]\S*)))"""
)
WORD = re.compile(r"[^\W\d_]+")
# Characters around a candidate in which its neighbouring words are looked for.
CONTEXT = 40
# Neighbouring words are told apart by a checksum in so many columns on either side.
WORD_SLOTS = 24
# Labelled findings that the forest is trained on, at most about.
TRAIN_ROWS = 20_000
# Share of documents in which a word must occur to be in the dictionary. It bounds the
# dictionary: (words of a document) / MIN_SHARE.
MIN_SHARE = 0.005


def common_words(docs: DataFrame, text: str = "text", min_share: float = MIN_SHARE) -> frozenset[str]:
    """Lower-case words of three letters or more that many documents contain; all documents count."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(docs[text]), r"[^\p{L}]+"))).alias("word"))
    counts = words.where(F.length("word") >= 3).groupBy("word").count()
    return frozenset(r["word"] for r in counts.where(F.col("count") >= min_share * docs.count()).collect())


def _covered(value: str, words: frozenset[str], longest: int) -> float:
    """Share of the letters of ``value`` that dictionary words cover, longest first from the left."""
    letters = covered = 0
    for run in WORD.findall(value.lower()):
        letters += len(run)
        k = 0
        while k < len(run):
            size = next((n for n in range(min(longest, len(run) - k), 2, -1) if run[k : k + n] in words), 0)
            covered += size
            k += size or 1
    return covered / letters if letters else 0.0


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def features(text: str, start: int, end: int, words: frozenset[str], longest: int) -> list[float]:
    """What the forest sees of the candidate at ``start``: its make-up, its place in a path and its neighbourhood.

    ``longest`` is the length of the longest of ``words``.
    """
    value = text[start:end]
    kinds = [_kind(c) for c in value]
    before = WORD.findall(text[max(0, start - CONTEXT) : start].lower())[-2:]
    after = WORD.findall(text[end : end + CONTEXT].lower())[:1]
    near = [0.0] * (2 * WORD_SLOTS)
    for side, found in enumerate((before, after)):
        for word in found:
            near[side * WORD_SLOTS + zlib.crc32(word.encode()) % WORD_SLOTS] = 1.0
    return [
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / len(value),
        *(kinds.count(k) / len(value) for k in range(4)),
        len(set(value)) / len(value),
        _covered(value, words, longest),
        float(value.count("/")),
        float(bool(re.search(r"\.[a-z]{2,4}$", value))),
        # The share of a path's parts that read like names of folders, and whether the path goes on outside.
        sum(bool(re.fullmatch(r"[a-z]{2,12}", part)) for part in value.split("/")) / (value.count("/") + 1),
        float(text[max(0, start - 1) : start] in ("/", "\\", ".") or text[end : end + 1] in ("/", "\\")),
        *near,
    ]


def spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of ``text`` start and end.

    A long run that is a short name with its value, such as ``api_key=...``, gives the value alone.
    """
    named = set()
    for m in NAMED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 4:
            end = start + len(m[4].rstrip(".,;:\"'`)]}"))
        if end > start:
            named.add((start, end))
    found = sorted(named)
    for m in LONG_RUN.finditer(text):
        i = bisect_left(found, (m.start(), 0))
        if not (i < len(found) and found[i][0] <= m.start() + 16 and found[i][1] <= m.end()):
            named.add(m.span())
    return sorted(named)


def candidates(rows: DataFrame, words: frozenset[str]) -> DataFrame:
    """(key, start, end, value, features) of every candidate in (key, text); positions count characters."""

    longest = max(map(len, words), default=0)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (key, start, end, text[start:end], features(text, start, end, words, longest))
                for key, text in zip(batch["key"], batch["text"]) for start, end in spans(text or "")
            ]
            yield pd.DataFrame(out, columns=["key", "start", "end", "value", "features"])

    schema = T.StructType(
        [
            rows.schema["key"], T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
            T.StructField("value", T.StringType()), T.StructField("features", T.ArrayType(T.DoubleType())),
        ]
    )
    return rows.select("key", "text").mapInPandas(find, schema)


def train(findings: DataFrame, words: frozenset[str]) -> RandomForestClassificationModel | float:
    """A forest learned from labelled ``findings``: (text, is_secret), the text with its candidate.

    Above TRAIN_ROWS findings an even sample by hash is used. Rows without a label don't count. If
    all findings have one label, it is returned in place of a forest; 0.0 if there are none.
    """
    labelled = findings.where("text IS NOT NULL AND is_secret IS NOT NULL")
    step = max(1, labelled.count() // TRAIN_ROWS)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(step)) == 0)
    rows = candidates(sample.select(F.col("is_secret").cast("double").alias("key"), "text"), words)
    # The forest reads its rows many times.
    rows = materialize(rows.select("key", array_to_vector("features").alias("vector")))
    least, most = rows.agg(F.min("key"), F.max("key")).first()
    if least == most:
        return most or 0.0
    return RandomForestClassifier(labelCol="key", featuresCol="vector", numTrees=30, maxDepth=8, seed=1).fit(rows)


def find_secrets(docs: DataFrame, findings: DataFrame, text: str = "text", doc_id: str = "doc_id", min_score: float = 0.5) -> DataFrame:
    """(doc_id, start, end, value, score): the candidates in ``docs`` that the forest takes for secrets.

    ``findings`` are labelled examples, see :func:`train`; :func:`example_findings` makes some.
    NULL and empty texts have no secrets; an empty table gives no rows.
    """
    words = common_words(docs, text)
    model = train(findings, words)
    found = candidates(docs.select(docs[doc_id].alias("key"), docs[text].alias("text")), words)
    if isinstance(model, float):
        scored, score = found, F.lit(model)
    else:
        scored, score = model.transform(found.withColumn("vector", array_to_vector("features"))), vector_to_array("probability")[1]
    return scored.select(F.col("key").alias("doc_id"), "start", "end", "value", score.alias("score")).where(F.col("score") >= min_score)


def example_findings(docs: DataFrame, text: str = "text", sample_docs: int = TRAIN_ROWS // 20) -> DataFrame:
    """(text, is_secret): labelled findings in the words of ``docs``, for a corpus without any of its own.

    About ``sample_docs`` distinct texts, chosen by hash, lend their words. The credentials in them,
    and the things that look like some, are checksums of the texts.
    """
    step = max(1, docs.count() // sample_docs)
    chosen = docs.select(docs[text].alias("text")).where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(step)) == 0))
    words = F.split(F.substring("text", 1, 200), r"\s+")
    word = lambda n: F.coalesce(F.get(words, F.lit(n)), F.lit("x"))
    digest, crc = F.sha2("text", 256), F.crc32(F.col("text").cast("binary")).cast("string")
    hex40, mixed = F.left(digest, F.lit(40)), F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")
    url_safe = F.translate(mixed, "+/", "-_")
    short = F.concat(F.lower(F.left(F.regexp_replace(word(5), r"\P{L}", ""), F.lit(6))), F.right(crc, F.lit(4)))
    lit = F.lit

    def said(secret: bool, *parts) -> Column:
        return F.struct(F.concat(word(0), lit(" "), *parts, lit(" "), word(1)).alias("text"), lit(secret).alias("is_secret"))

    made = F.array(
        said(True, lit('token = "'), hex40, lit('"')),
        said(True, lit('TOKEN = "'), F.upper(hex40), lit('"')),
        said(True, lit("password: "), F.left(mixed, lit(24))),
        said(True, lit("api_key="), mixed),
        said(True, lit("password: "), short),
        said(True, lit('pwd: "'), F.left(mixed, lit(4)), lit("!"), F.substring(mixed, 5, 5), lit('$"')),
        # A signed web token, a private key and a connection with its password.
        said(True, lit("Bearer eyJhbGciOiJIUzI1NiJ9.eyJ"), F.left(url_safe, lit(30)), lit("."), url_safe),
        said(True, lit("-----BEGIN PRIVATE KEY-----\n"), mixed, F.left(mixed, lit(21)), lit("\n-----END")),
        said(True, lit("postgres://app:"), F.left(url_safe, lit(12)), lit("@db.internal/main")),
        said(False, lit("commit "), hex40),
        said(False, word(2), lit(" "), F.right(F.concat(lit("4" + "0" * 16), crc), lit(16))),
        said(False, lit("src/"), F.lower(word(3)), lit("/"), F.left(digest, lit(12)), lit(".js")),
        said(False, lit("https://www.example.com/"), F.lower(word(3)), lit("/"), F.lower(word(4)), lit("/index.html")),
        said(False, F.lower(word(4)), F.lower(word(5)), F.lower(word(6)), F.lower(word(7)), lit("@mail.example.com")),
        said(False, F.initcap(F.regexp_replace(F.concat(word(4), word(5), word(6), word(7)), r"\P{L}", ""))),
        said(False, F.lower(word(2)), lit(": "), word(3)),
        said(False, lit("the key "), F.lower(word(4))),
        said(False, lit("password "), F.lower(word(5))),
        said(False, lit("total = "), F.right(crc, lit(4))),
        said(False, F.lower(word(6)), lit(': "'), word(7), lit(" "), word(8), lit('"')),
    )
    return chosen.distinct().select(F.explode(made).alias("f")).select("f.*")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """The secrets in all documents, by a forest trained on findings made from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs, example_findings(docs))
