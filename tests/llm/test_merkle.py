"""Proofs of rows against a tree that is built row by row."""

from __future__ import annotations

from hashlib import sha256

from farelake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, received string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def test_proofs_equal_a_plain_tree(spark):
    # Invented rows in sources of 1, 2, 9, 10 and 40 documents; every fifth text was altered on its way.
    sizes = {None: 1, "": 2, "b": 9, "z": 10, "é": 40}
    rows = [
        (100 * n + i, source, None if i % 3 else "en", i, None if i == 4 else f"text {i}\n", "x", None if i == 4 else f"text {i}" + "\n" * (i % 5 > 0))
        for n, (source, size) in enumerate(sizes.items()) for i in range(size)
    ]
    trees = {s: levels_of([leaf(*r[:5]) for r in rows if r[1] == s]) for s in sizes}
    top = levels_of([trees[s][-1][0] for s in sizes])
    want = set()
    for r in rows:
        folded, siblings = leaf(*r[:4], r[6]), []
        for pos, levels in ((r[0] % 100, trees[r[1]]), (r[0] // 100, top)):
            for level in levels[:-1]:
                low = pos // 3 * 3
                before, after = level[low:pos], level[pos + 1 : low + 3]
                siblings += before + after
                folded, pos = digest(*before, folded, *after), pos // 3
        want.add((r[0], leaf(*r[:5]), trees[r[1]][-1][0], top[-1][0], digest(*siblings), folded, r[4] == r[6]))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for levels in (1, 2, 8):
        assert set(map(tuple, merkle.verify_rows(docs, {"text": "received"}, levels=levels).collect())) == want


def test_odd_tables(spark):
    assert merkle.verify_rows(spark.createDataFrame([], SCHEMA)).count() == 0
    # Repeated rows, without ids, and one long text.
    rows = [(None, None, None, None, None, None, None)] * 4 + [(1, "a", None, None, "long " * 100_000, None, None)]
    got = merkle.verify_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and all(r.verified for r in got)


def test_missing_nodes_are_only_those_that_do_not_follow():
    assert list(merkle.missing_nodes(0, 26, 27)) == []
    assert list(merkle.missing_nodes(4, 4, 10)) == [(0, 3), (0, 5), (1, 0), (1, 2), (2, 1)]
    assert list(merkle.missing_nodes(3, 8, 10)) == [(1, 0), (2, 1)]
