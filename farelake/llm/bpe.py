"""Streaming byte-pair encoding with a bounded look-ahead, and incremental decoding.

Byte-pair merging looks at a whole word, but a token near its start never depends on text
beyond a distance that follows from the merge list alone. :func:`sufficient_lookahead` computes
it. The encoder merges a window of a word, emits the tokens that end at least that far from the
window's end, and moves on, so a word of any length needs constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_END = "</w>"
# Words, and chunks between white space, whose tokens a worker remembers, and the longest such.
CACHE_ENTRIES = 150_000
CACHE_LENGTH = 100
# Texts coded before their results are handed on, and token ids decoded at a time.
ROWS_AT_ONCE = 256
DECODE_STEP = 1 << 16


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols after a token's end that can influence it, at most.

    Unseen text can only change tokens through a chain of merges, each using up the token to the
    left of the last change: a merge (a, b) carries the change len(a) symbols to the left, and
    the next one needs a later merge whose right part starts with a. The longest such chain,
    found merge by merge, is the bound.
    """
    reach: dict[str, int] = {}
    most = 0
    for left, right in merges:
        longest = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0) + len(left)
        reach[left] = max(longest, reach.get(left, 0))
        most = max(most, longest)
    return most


class StreamingEncoder(dict):
    """Token ids of UTF-8 text for a byte-level BPE vocabulary with word ends.

    As a dictionary it maps a chunk without white space to its ids, packed as little-endian
    unsigned 32-bit numbers, and remembers short ones.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        self.known: dict[str, bytes] = {}
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m) for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.vocab[a + b] for a, b in merges]
        # The word end counts as one symbol more, which can only raise the bound.
        self.lookahead = sufficient_lookahead((a.replace(WORD_END, "\0"), b.replace(WORD_END, "\0")) for a, b in merges)
        self.window = 2 * self.lookahead + 64
        symbols = byte_symbols()
        self.inner = [self.vocab[s] for s in symbols]
        self.final = [self.vocab[s + WORD_END] for s in symbols]
        self.lengths = {i: len(token.removesuffix(WORD_END)) for token, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def merge(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, in the order of the merge list and from left to right."""
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            ids[k] = token = self.merged[best]
            del ids[k + 1], ranks[k]
            if k < len(ranks):
                ranks[k] = rank_of((token, ids[k + 1]), none)
            if k:
                ranks[k - 1] = rank_of((ids[k - 1], token), none)
        return ids

    def symbols(self, end: bytes) -> list[int]:
        """The ids of single bytes for the ``end`` of a word."""
        ids = [self.inner[b] for b in end]
        ids[-1] = self.final[end[-1]]
        return ids

    def stream(self, word: bytes) -> Iterator[int]:
        """The tokens of one word, each emitted once no later byte can change it."""
        start, end = 0, len(word)
        while end - start > self.window:
            stop = start + self.window
            for token in self.merge([self.inner[b] for b in word[start:stop]]):
                if start + self.lengths[token] > stop - self.lookahead:
                    break
                start += self.lengths[token]
                yield token
        yield from self.merge(self.symbols(word[start:]))

    def word(self, word: str) -> bytes:
        """The packed ids of one lower-case word."""
        packed = self.known.get(word)
        if packed is None:
            data = word.encode()
            # All of a word that fits the window is stable at once.
            ids = self.merge(self.symbols(data)) if len(data) <= self.window else list(self.stream(data))
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= CACHE_LENGTH:
                if len(self.known) >= CACHE_ENTRIES:
                    self.known.clear()
                self.known[word] = packed
        return packed

    def __missing__(self, chunk: bytes) -> bytes:
        """Special tokens count as they stand; other text is put in form NFC and lower-cased."""
        if chunk.isalpha():
            return self.word(chunk.decode().lower())
        out = []
        for part in self.specials.split(chunk.decode(errors="replace")):
            if part in self.special:
                out.append(struct.pack("<I", self.special[part]))
                continue
            # A capital sigma always becomes a plain small one here, also at the end of a word.
            plain = part.lower() if part.isascii() else normalize("NFC", part).replace("Σ", "σ").lower()
            out.extend(map(self.word, self.words.findall(plain)))
        packed = b"".join(out)
        if len(chunk) <= CACHE_LENGTH:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = packed
        return packed

    def forget(self) -> None:
        """Drops the remembered chunks and words."""
        self.clear()
        self.known.clear()

    def encode(self, text: bytes) -> bytes:
        """The packed ids of ``text``. No token spans white space, so each chunk is encoded alone."""
        return b"".join(map(self.__getitem__, text.split()))


class StreamingDecoder:
    """Text from token ids, a step at a time; keeps only the bytes of an unfinished character."""

    def __init__(self, pieces: list[bytes], separator: bytes = b""):
        self.pieces, self.separator = pieces, separator

    def decode(self, packed: bytes) -> str:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(packed, "<u4")
        out = []
        for start in range(0, len(ids), DECODE_STEP):
            step = self.separator.join(map(self.pieces.__getitem__, ids[start : start + DECODE_STEP].tolist()))
            out.append(state.decode((self.separator if start else b"") + step))
        return "".join(out) + state.decode(b"", True)


def pieces_of(spec: dict) -> list[bytes]:
    """Each id's vocabulary entry in UTF-8, as a tokenizer without a decoder prints it."""
    named = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [named.get(i, "").encode() for i in range(max(named) + 1)]


@cache
def _coders(spec: str) -> tuple[StreamingEncoder, StreamingDecoder]:
    parsed = json.loads(spec)
    return StreamingEncoder(parsed), StreamingDecoder(pieces_of(parsed), b" ")


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by token_ids, n_tokens and the text decoded from these ids.

    ``token_ids`` holds packed little-endian unsigned 32-bit ids. ``tokenizer_file`` is a
    byte-level BPE vocabulary with word ends in the tokenizers library's JSON form; a few MB at
    most, it travels to the workers with the job. NULL counts as empty and gives no tokens.
    Columns of ``docs`` with the three new names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(spec.value)
        for batch in batches:
            # Small results keep few decoded texts in memory at a time.
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encoder.encode(t or b"") for t in part["text"].to_pylist()]
                coded = [pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([part["row"], *coded], names=["row", "token_ids", "decoded"])
            pa.default_memory_pool().release_unused()
        # The worker lives on for other tasks, which need the memory more than these words.
        encoder.forget()

    new = ("token_ids", "n_tokens", "decoded")
    others = [c for c in docs.columns if c != text and c.lower() not in new]
    rows = docs.select(F.struct(F.lit(0).alias("__"), *[docs[c] for c in others]).alias("row"), docs[text].cast("binary").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    coded = rows.mapInArrow(code, schema)
    count = (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")
    return coded.select(*[F.col("row")[c].alias(c) for c in others], "token_ids", count, "decoded")


def tokenized_documents(spark, data_dir: str) -> DataFrame:
    """Every document's token count, with checksums of its ids and of their decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
