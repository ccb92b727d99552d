"""Corpus operators against brute force, other implementations and hand-made cases."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm import ann, bpe, chat, dedup, langid, mixing, pii, secrets, sharding, simhash
from farelake.llm.components import component_roots

SCHEMA = "doc_id long, text string, source string, kept string, shard string"
# Invented texts: copies that differ in case, NULL and empty ones, equal ids and a long one.
ODD = [
    (1, "Red fox", "a", "x", None), (2, "red FOX", "a", None, "y"), (2, "red fox", None, None, None), (3, None, None, None, None),
    (4, "", "b", None, None), (None, "Ünder", "b", None, None), (None, "ünder", "b", None, None), (5, "word " * 30_000, "b", None, None),
    (6, " \n\t", "c", None, None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_copies_equal_the_statement(spark, odd):
    got = dedup.exact_copies(spark, odd)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
    assert Counter(map(tuple, got.collect())) == Counter(con.execute(dedup.EXACT_COPIES_SQL).fetchall())


def test_dropping_copies_keeps_one_row_of_each_text(odd_docs, no_docs):
    rows = dedup.drop_copies(odd_docs).collect()
    assert Counter(r.text.lower() if r.text and r.text.isascii() else r.text or "" for r in rows) == Counter(
        ["red fox", "", "Ünder", "ünder", "word " * 30_000, " \n\t"]
    )
    assert dedup.drop_copies(no_docs).count() == dedup.mark_copies(no_docs).count() == 0


def test_shards_are_contiguous_and_balanced(odd_docs, no_docs):
    rows = sorted(sharding.balanced_shards(odd_docs, 3).collect(), key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id if r.doc_id is not None else -1 for r in rows]
    assert ids == sorted(ids) and len(rows) == len(ODD)
    for shard in {r.shard for r in rows}:
        slots = [r.slot for r in rows if r.shard == shard]
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(no_docs, 3).count() == 0


def test_last_document_of_a_large_corpus_is_in_the_last_shard(spark):
    # An invented total of 30 GB whose last document has 740 bytes.
    total = 30 * 10**9
    row = spark.range(1).select(sharding.shard_at(F.lit(2 * total - 740), F.lit(total), 40).alias("last"), sharding.shard_at(F.lit(740), F.lit(total), 40).alias("first"))
    assert tuple(row.first()) == (39, 0)


def test_mix_reaches_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least(F.col("id") % 7, F.lit(3))).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 50 + 1).cast("int")).alias("text"),
    )
    plan = mixing.plan_mix(docs, shards=4, block_words=2000).select("row.source", "size", "source_size", "target", F.size("places").alias("n"))
    rows = plan.collect()
    assert max(r.n for r in rows) <= 3
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-3
    for source, target in targets.items():
        assert abs(sum(r["size"] * r.n for r in rows if r.source == source) - target) <= 50
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.plan_mix(docs.repartition(5), shards=4, block_words=2000).select(*[F.col("row.source"), "size", "source_size", "target", F.size("places")]).collect()))
    assert set(mixing.mix(odd_docs).columns) == set(odd_docs.columns)
    assert mixing.mix(no_docs).count() == 0


def test_a_long_document_does_not_keep_short_ones_out(spark):
    # Invented: 200 short documents and one of 10,000 words, with a target of 0.6 times their words.
    rows = [(i, "b", "w " * 80) for i in range(200)] + [(200, "b", "w " * 10_000)] + [(300 + i, "a", "w " * 100) for i in range(286)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed in (1, 2, 3):
        plan = mixing.plan_mix(docs, shards=2, seed=seed, block_words=2000).where("row.source = 'b'")
        taken, target = plan.agg(F.sum(F.size("places") * F.col("size")), F.max("target")).first()
        assert abs(taken - target) <= 80


def test_encoding_equals_the_tokenizers_library(spark, odd_docs, no_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    encoder = bpe.StreamingEncoder(json.load(open(tokenizer_file, encoding="utf-8")))
    rng = random.Random(1)
    pieces = ["a", "B", "é", "Σ", " ", "\n", "\x1c", "²", "'s", "<|endoftext|>", "<|", "漢", "😀", "İ", "the", "ing", "가", "́"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 15))) for _ in range(2000)]
    texts += ["".join(rng.choices("aehnt", k=3 * encoder.window))]
    for text in texts:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for row in bpe.encode_texts(odd_docs.withColumn("copy", F.col("text")), tokenizer_file).collect():
        ids = library.encode(row.copy or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))
    assert bpe.encode_texts(no_docs, tokenizer_file).count() == 0


def test_fingerprints_and_links_equal_brute_force(spark, odd_docs, no_docs):
    words = "one two three four five six".split()
    votes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > 4)
    assert simhash.fingerprint(b"One TWO  three\nfour five six") == want
    rng = random.Random(2)
    values = {0, *(rng.getrandbits(64) for _ in range(60))}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    got = {tuple(sorted(r)) for r in simhash.close_pairs(spark.createDataFrame(signed, "fp long")).collect()}
    mask = (1 << 64) - 1
    assert got == {tuple(sorted((a, b))) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (6, 3), (None, None)} <= groups
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_component_roots_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 91)], "a long, b long"))
    assert dict(map(tuple, component_roots(links).collect())) == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_languages_of_held_out_documents(spark, sf001, no_docs):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if r.text and r.lang}
    rows = [r for r in langid.document_languages(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.lang_pred == labels[r.doc_id] for r in rows) >= 0.95 * len(rows) > 0
    model = langid.learn(no_docs.withColumn("lang", F.lit("x")))
    assert model.predict("text") == model.predict(None) == ("und", 0.0)


def test_copies_do_not_outweigh_a_language(spark):
    # Invented: 30 English texts, and one more that is copied 3,000 times.
    words = "the quick brown fox jumps over lazy dogs while seven wizards brew strong coffee".split()
    rng = random.Random(4)
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(30)]
    for copied in ("zzz yyy", "xxx qqq", "vvv kkk", "jjj www"):
        docs = spark.createDataFrame([(t, "en") for t in texts + [copied] * 3000] + [("el perro come pan", "es")], "text string, lang string")
        model = langid.learn(docs, sample_docs=10)
        assert all(model.predict(t)[0] == "en" and model.predict(t)[1] > 0.5 for t in texts)


def test_nearest_neighbours_find_nine_in_ten(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(3000, 8)), np.ones((40, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = ann.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3001, 100):
        score = np.linalg.norm(vectors - vectors[q], axis=1)
        best = [i for i in np.lexsort((np.arange(len(vectors)), score)) if i != q][:10]
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 310
    # Equal vectors go by id.
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 3000] == list(range(3001, 3011))


def test_search_widens_until_the_lists_hold_nine_in_ten():
    # Vectors without clusters, for which 64 of 512 lists are far too few.
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph = ann.CentroidGraph(ann.balanced_centroids(vectors[:20_000], 512))
    near = lambda queries: [vectors[np.argsort(row)[1:11]] for row in ann.distances(queries, vectors)]
    beam, ratio = ann.search_width(graph, vectors[:200], near(vectors[:200]))
    assert beam > 64
    hits = 0
    for query, best in zip(vectors[2000:2100], near(vectors[2000:2100])):
        found, reach = graph.search(query, beam)
        row, home = ann.lists_of(best, graph.centroids)
        hits += len(set(row[np.isin(home, found[reach <= ratio * reach[0]])]))
    assert hits >= 0.9 * 1000


def test_only_maximal_conversations_are_rendered(spark):
    # Invented chat turns: 2 continues 1, 3 equals 2, 4 differs in its first turn.
    chats = {1: ["hi", "yes"], 2: ["hi", "yes", "<|end|>"], 3: ["hi", "yes", "<|end|>"], 4: ["ho", "yes"]}
    rows = [(c, t, "user", text) for c, turns in chats.items() for t, text in enumerate(turns)] + [(None, 0, None, None), (5, None, None, None)]
    got = {r.conv_id: (r.turns, r.snapshots, r.text) for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 4, 5}
    assert got[2] == (3, 2, "<|user|>\nhi<|end|>\n<|user|>\nyes<|end|>\n<|user|>\n< |end|><|end|>\n")


def test_surrogates_keep_kind_and_identity(spark, odd_docs, no_docs):
    # Invented personal data.
    texts = ["Mr. John Smith, a.b@c.org, +1 (168) 555-5254, 4111 1111 1111 1111", "Mr Smith 168-555-5254 10.0.0.1", None, "plain 2026-05-03"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c, d = (r.clean for r in pii.replace_personal_data(docs, "k").orderBy("row.doc_id").collect())
    assert not any(x in a + b for x in ("John", "Smith", "a.b@c.org", "555-5254", "4111", "10.0.0.1"))
    assert a.split(",")[0].split()[-1] == b.split()[1] and a.split(", ")[2][-4:] == b.split()[2][-4:]
    assert (c, d) == (None, texts[3])
    assert pii.replace_personal_data(odd_docs, "k").count() == len(ODD) and pii.replace_personal_data(no_docs, "k").count() == 0
    many = spark.range(3000).select(F.concat(F.lit("male:N"), F.col("id")).alias("entity"))
    assert pii.surrogates(many, "k").select("surrogate").distinct().count() == 3000


def test_phone_numbers_of_every_grouping_are_replaced(spark):
    # Invented phone numbers.
    phones = [
        "+15551234567", "+1 (068) 555-2748", "+49 30 1234567", "+49 (0)30 123 45 67", "+33 6 12 34 56 78", "+34 612 345 678", "+442079460958",
        "06 12 34 56 78", "06.12.34.56.78", "0612345678", "612 345 678", "612 34 56 78", "612345678", "91 234 56 78",
        "030 1234567", "(030) 123 45 67", "0171/1234567", "0171-1234567", "(212) 555-0100", "212-555-0100", "212.555.0100",
    ]
    others = ["on 2026-05-03 at 10:30", "on 03.05.2026 10:30", "in 1914-1918", "costs 1,250,000.00", "version 3.14.15"]
    docs = spark.createDataFrame(list(enumerate([f"Call {p}, please." for p in phones] + others)), "doc_id long, text string")
    clean = [r.clean for r in pii.replace_personal_data(docs, "k").orderBy("row.doc_id").collect()]
    shape = lambda text: "".join("0" if c.isdigit() else c for c in text)
    for phone, text in zip(phones, clean):
        assert phone not in text and shape(text) == shape(f"Call {phone}, please."), (phone, text)
        assert sum(a != b for a, b in zip(text, f"Call {phone}, please.")) >= 4, (phone, text)
    assert clean[len(phones) :] == others
    # One number with and without its country code keeps one surrogate.
    digits = dict(zip(phones, ("".join(filter(str.isdigit, t)) for t in clean)))
    assert digits["+33 6 12 34 56 78"][-9:] == digits["06 12 34 56 78"][-9:] and digits["+49 30 1234567"][-9:] == digits["030 1234567"][-9:]


def test_names_found_after_a_title_are_replaced_alone_too(spark):
    # Invented people.
    texts = [
        "Mr. John Smith called. Smith said that John's Smithsonian visit was off.", "Mr. McDonald and Mrs. Smith-Jones met Mr. O'Brien. McDonald left O'Brien's house.",
        "Smith is no name here.", "Herr Weber Frau Müller",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c, d = (r.clean for r in pii.replace_personal_data(docs, "k").orderBy("row.doc_id").collect())
    given, family = a.split()[1], a.split()[2]
    assert a == f"Mr. {given} {family} called. {family} said that {given}'s Smithsonian visit was off." and {given, family}.isdisjoint({"John", "Smith"})
    words = b.split()
    assert b == f"Mr. {words[1]} and Mrs. {words[4]} met Mr. {words[7]} {words[8]} left {words[7][:-1]}'s house." and words[8] == words[1]
    assert not any(x in b for x in ("Mc", "Donald", "Smith", "Jones", "Brien"))
    assert c == texts[2] and d.split()[::2] == ["Herr", "Frau"] and "Weber" not in d and "Müller" not in d


def test_short_secrets_after_their_name_are_found(spark):
    # Invented credentials and look-alikes.
    rng = random.Random(6)
    words = "river stone window garden letter market summer bridge".split()
    secret = lambda: rng.choice(words)[:6] + rng.choice(["", "!", "$"]) + str(rng.randrange(1000, 9999))
    labelled = [(f"my password: {secret()} ok", True) for _ in range(150)] + [(f'the pwd: "{secret()}" ok', True) for _ in range(150)]
    labelled += [(f"the {rng.choice(words)}: {rng.choice(words)} ok", False) for _ in range(300)]
    texts = ["my password: hunter2024 ok", 'the pwd: "S3cure!pass2" ok', "the garden: summer ok", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, spark.createDataFrame(labelled, "text string, is_secret boolean"))
    assert {(r.doc_id, r.value) for r in found.collect()} == {(0, "hunter2024"), (1, "S3cure!pass2")}
    values = lambda text: [text[a:b] for a, b in secrets.spans(text)]
    run = "0123456789abcdef" * 2
    assert values('pwd: "S3cure!pass"') == ["S3cure!pass"] and values("token hunter2, then") == ["hunter2"]
    assert values(f"api_key={run}") == values(f'token = "{run}"') == values(f"commit {run}") == [run]


def test_numbers_never_share_a_surrogate(spark):
    # All two-digit numbers, so there is no free one to escape to; valid card numbers; and single digits.
    numbers = [f"phone:{n:02d}" for n in range(100)] + [f"phone:{n}" for n in range(10)] + [f"number:{4111111111110000 + n}" for n in range(3000)]
    got = dict(map(tuple, pii.surrogates(spark.createDataFrame([(n,) for n in numbers], "entity string"), "k").collect()))
    assert {v for k, v in got.items() if len(k) == 8} == {f"{n:02d}" for n in range(100)}
    for size in (7, 23):
        mine = [k for k in numbers if len(k) == size]
        assert len({got[k] for k in mine}) == len(mine) and all(len(got[k]) == len(k.split(":")[1]) for k in mine)
        assert all(got[k] != k.split(":")[1] for k in mine)
    luhn = lambda n: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(n))) % 10
    assert all(luhn(k.split(":")[1]) == luhn(v) for k, v in got.items() if len(k) == 23)


def test_long_runs_of_personal_data_need_no_stack(spark):
    # Invented: an address of 100,000 parts, a name of as many, and other endless repetitions.
    texts = ["a@b" + ".c" * 100_000, "Mr. Ab" + "-Ab" * 100_000, "Mr. " + "A'" * 100_000, "1 " * 100_000, "+1" + " 1" * 100_000, "Dr. " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert pii.replace_personal_data(docs, "k").count() == len(texts)
    clean = {r.row.doc_id: r.clean for r in pii.replace_personal_data(docs.where("doc_id < 2"), "k").collect()}
    assert clean[0].endswith("@example.com") and len(clean[0]) < 100 and "-Ab" not in clean[1]


def test_titles_scripts_and_plain_numbers(spark):
    # Invented people and numbers.
    texts = ["Dr. Jane Doe met MR. SMITH.", "Prof. Dr. Weber", "Mr. Παπαδόπουλος and г-н Иванов", "order 612345678 of 2026"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c, d = (r.clean for r in pii.replace_personal_data(docs, "k").orderBy("row.doc_id").collect())
    words = a.split()
    assert words[0] == "Dr." and words[4] == "MR." and words[5].isupper() and not any(x in a for x in ("Jane", "Doe", "SMITH"))
    assert b.startswith("Prof. Dr. ") and "Weber" not in b
    greek, russian = c.split()[1], c.split()[4]
    assert "α" <= greek[-1].lower() <= "ώ" and greek != "Παπαδόπουλος" and "а" <= russian[-1] <= "я" and russian != "Иванов"
    assert d == texts[3]


def test_secrets_in_odd_tables_and_with_one_label(spark, odd_docs, no_docs):
    # Invented credentials.
    docs = spark.createDataFrame([(1, "token = 0123456789abcdef0123456789abcdef"), (2, None), (3, "")], "doc_id long, text string")
    findings = lambda *labels: spark.createDataFrame([(f"password: hunter{i}", label) for i, label in enumerate(labels)], "text string, is_secret boolean")
    assert secrets.find_secrets(no_docs, secrets.example_findings(no_docs)).count() == 0
    assert secrets.find_secrets(docs, findings()).count() == secrets.find_secrets(docs, findings(False, False)).count() == 0
    assert [r.doc_id for r in secrets.find_secrets(docs, findings(True, None)).collect()] == [1]
    assert secrets.find_secrets(odd_docs, secrets.example_findings(odd_docs)).columns == ["doc_id", "start", "end", "value", "score"]


def test_secrets_of_held_out_texts(spark, sf001):
    # The examples of half the documents train the forest, those of the others are searched.
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    half = lambda n: secrets.example_findings(docs.where(f"doc_id % 2 = {n}"))
    unseen = half(1).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    found = {r.doc_id for r in secrets.find_secrets(unseen, half(0)).select("doc_id").distinct().collect()}
    rows = unseen.collect()
    assert sum((r.doc_id in found) == r.is_secret for r in rows) >= 0.93 * len(rows)
