"""Near duplicates by shared shingles, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farelake.llm import minhash

SCHEMA = "doc_id long, text string, set_id string, root string"


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()


def all_pairs(rows: list[tuple]) -> dict:
    """doc_id -> (shingles, smallest linked doc_id) by comparing every pair."""
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * both >= 85 * either:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_components_equal_a_comparison_of_all_pairs(spark):
    # Invented: a group of near copies with up to eight changed words, most pairs of which are not alike.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=150)
    rows = [(1, "Some Text with A few words", "x", None), (2, "some text with a FEW words", None, "y"), (3, None, None, None), (4, "", None, None)]
    rows += [(5, " \n\t", None, None), (6, "one", None, None), (7, "ONE", None, None), (8, "one two", None, None), (9, "Ünder", None, None), (10, "ünder", None, None)]
    for i in range(20, 200):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((i, " ".join(copy), None, None))
    rows += [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))), None, None) for i in range(300, 400)]
    rows += [(500, "word " * 50_000, None, None), (501, "word " * 40_000, None, None)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert got == all_pairs(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d", None, None), (None, "e f g h", None, None), (7, "A b c d", None, None), (7, "A b c d", None, None)]
    got = sorted(map(tuple, minhash.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == [(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False), (None, 2, None, True)]
    assert minhash.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        minhash.similar_documents(spark.createDataFrame([], SCHEMA), percent=50)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (200, 600, 900):
        values = rng.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
        a, b = values[:1000], values[1000 - shared :]
        agreement = (minhash.signature(a) == minhash.signature(b)).mean()
        assert abs(agreement - shared / (2000 - shared)) < 0.12
