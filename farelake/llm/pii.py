"""Replacing personal data by consistent surrogates of the same kind.

Every distinct entity of the corpus gets one keyed surrogate: the same person, number or
address reads the same in all documents, and different ones stay different. Surrogates keep
the format (digits stay where digits were), the script and, for names, the gender.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import small_or_shuffled
from farelake.operators.joins import materialize

MALE_TITLES = r"Mr|MR|Herr|HERR|Monsieur|Señor|Господин|г-н|Κύριος"
FEMALE_TITLES = r"Mrs|MRS|Ms|MS|Miss|Frau|FRAU|Madame|Señora|Госпожа|г-жа|Κυρία"
# These tell no gender.
OTHER_TITLES = r"Dr|DR|Prof|PROF|Professor"
TITLES = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})"
# Names such as McDonald, O'Brien and Smith-Jones; a possessive 's stays outside.
# Repeated groups are possessive, so that long texts need no stack.
NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
# Words before a telephone number that is written without any grouping.
CALLED = r"(?<=(?:Tel|tel|TEL|Call|call|hone|léfono|óvil|Llame|llame)[.:]{0,2} {0,2})"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Phone numbers: international ones in any grouping, then the national groupings.
PHONES = [
    r"\+(?:[ .()/\u00a0\u202f-]{0,3}\d){8,15}",
    # United States: (212) 555 0100
    r"(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}",
    # France: 01 99 00 12 34
    r"0[1-9](?:(?:[ \u00a0\u202f]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    # Spain: 612 345 678, 612 34 56 78, 91 234 56 78
    r"[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3}| \d\d \d\d \d\d)",
    rf"{CALLED}[6-9]\d{{8}}",
    r"[89]\d \d{3} \d\d \d\d",
    # Germany: 030 1234567, (030) 123 45 67, 0171/1234567
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{2,4}(?: \d{2,4}){1,3}|\d{4,8}(?:-\d{1,4})?)",
    # France and Germany without groups
    r"0[1-9]\d{8,9}",
]
# Grouped card numbers come before phone numbers, which they could pass for. Look-behinds let each pattern start only at the edge of a run, so long runs are read once.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    "number": r"(?<!\d)(?:\d{13,19}|(?:\d{4} ){3}\d{4}|(?:\d{4}-){3}\d{4}|\d{3}-\d{2}-\d{4})(?!\d)",
    "phone": rf"(?<![\d+])(?:{'|'.join(f'{p}(?!\\d|[.-]\\d)' for p in PHONES)})",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}[A-Z0-9]{11,30}(?![\p{L}\p{N}])",
    "person": rf"(?=[DFHMPSГгΚ])(?<!\p{{L}}){TITLES}\.? (?:{TITLES}\.? )?{NAME}(?: (?!{TITLES}\b){NAME})?",
}
ANY = "|".join(PATTERNS.values())
# Every other kind has one of these; texts without them need no search for the costly patterns.
MARKS = "[0-9@]"
# Syllables of invented names and mailboxes, one for each hexadecimal digit of a digest.
LATIN = "ba de fi go ka le mi no pa re si to va we zu lo".split()
CYRILLIC = "ба де фи го ка ле ми но па ре си то ва ве зу ло".split()
GREEK = "βα δε φι γο κα λε μι νο πα ρε σι το βο ζε ζυ λο".split()
# Per script: its syllables, and how names of men, of women, of either and of families end.
SCRIPTS = {
    "IsCyrillic": (CYRILLIC, "н", "на", "й", "р"), "IsGreek": (GREEK, "ς", "να", "ι", "ρης"), "L": (LATIN, "n", "na", "y", "r"),
}
# Rounds of the permutation of numbers.
ROUNDS = 6


def _kind(found: Column) -> Column:
    tests = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    # What was only recognised by the word before it is a telephone number.
    return F.coalesce(*[F.when(test, F.lit(kind)) for kind, test in tests.items()], F.lit("phone"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _subscriber(phone: Column) -> Column:
    """The digits of ``phone`` without its country code, if that is one of the corpus's countries, and leading zeros."""
    return F.regexp_replace(_digits(F.regexp_replace(phone, r"^\+(?:1|33|34|49)", "")), "^0+(?=.)", "")


def _entities(found: Column) -> Column:
    """The entities named by one match as kind:value strings.

    A person's given name and family name are entities of their own, so that each keeps its
    surrogate where it occurs alone. Spelling variants of an address or a number are the same entity.
    """
    kind = _kind(found)
    words = F.split(F.regexp_replace(found, rf"^(?:{TITLES}\.? )+", ""), " ")
    titled = lambda titles: found.rlike(rf"^(?:{OTHER_TITLES})?\.? ?(?:{titles})\b")
    given = F.when(titled(MALE_TITLES), F.lit("male:")).when(titled(FEMALE_TITLES), F.lit("female:")).otherwise(F.lit("either:"))
    person = F.transform(words, lambda w, i: F.concat(F.when(i < F.size(words) - 1, given).otherwise(F.lit("family:")), w))
    value = (
        F.when(kind.isin("email", "address"), F.lower(found))
        .when(kind == "phone", _subscriber(found))
        .when(kind == "number", _digits(found))
        .otherwise(found)
    )
    return F.when(kind == "person", person).otherwise(F.array(F.concat(kind, F.lit(":"), value)))


def _syllables(digest: Column, count: Column, table: list[str]) -> Column:
    spoken = F.array(*map(F.lit, table))
    pick = lambda k: F.element_at(spoken, F.conv(F.substring(digest, k, F.lit(1)), 16, 10).cast("int") + 1)
    return F.array_join(F.transform(F.sequence(F.lit(1), count), pick), "")


def _luhn(body: Column) -> Column:
    """The digit that makes the Luhn sum of ``body`` and itself a multiple of ten."""
    total = F.aggregate(
        F.split(F.reverse(body), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(2).alias("by")),
        lambda a, d: F.struct(
            (a["sum"] + F.floor(F.coalesce(d.try_cast("int"), F.lit(0)) * a["by"] / 10).cast("int") + F.coalesce(d.try_cast("int"), F.lit(0)) * a["by"] % 10).alias("sum"),
            (3 - a["by"]).alias("by"),
        ),
        lambda a: a["sum"],
    )
    return (10 - total % 10) % 10


def _permuted(digits: Column, key: str) -> Column:
    """``digits`` mapped one to one to others of the same length, by a keyed Feistel network."""
    half = F.floor(F.length(digits) / 2).cast("int")

    def mix(a: Column, n: Column) -> Column:
        drawn = F.conv(F.left(F.sha2(F.concat_ws("\0", F.lit(key), n.cast("string"), F.length(digits).cast("string"), a["right"]), 256), F.lit(15)), 16, 10)
        size = F.length(a["left"])
        moved = (F.coalesce(a["left"].try_cast("long"), F.lit(0)) + drawn.cast("long")) % F.pow(F.lit(10), size).cast("long")
        return F.struct(a["right"].alias("left"), F.when(size == 0, "").otherwise(F.lpad(moved.cast("string"), size, "0")).alias("right"))

    start = F.struct(F.left(digits, half).alias("left"), F.substring(digits, half + 1, F.length(digits)).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, mix, lambda a: F.concat(a["left"], a["right"]))


def _other_number(digits: Column, key: str) -> Column:
    """Another number of the same length, whose check digit is right if that of ``digits`` is; never the same for two numbers."""
    body, last = F.left(digits, F.length(digits) - 1), F.right(digits, F.lit(1)).cast("int")
    moved = F.when(F.length(digits) > 1, _permuted(body, key)).otherwise("")
    shift = F.when(F.length(digits) > 1, _luhn(moved) - _luhn(body)).otherwise(3)
    return F.concat(moved, F.pmod(last + shift, F.lit(10)).cast("string"))


def _surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """A replacement for ``entity`` that only the holder of ``key`` can recompute."""
    kind, value = F.substring_index(entity, ":", 1), F.regexp_replace(entity, "^[a-z]+:", "")
    digest = F.sha2(F.concat_ws("\0", F.lit(key), entity, attempt.cast("string")), 256)
    octets = [F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") for k in range(4)]

    # Names grow by a syllable with each attempt, so there is always a free one.
    def name(size: int, ending: int) -> Column:
        made = {script: F.concat(F.initcap(_syllables(digest, attempt + size, parts[0])), F.lit(parts[ending])) for script, parts in SCRIPTS.items()}
        return F.coalesce(*[F.when(value.rlike(rf"^\p{{{script}}}"), text) for script, text in made.items()])

    return (
        F.when(kind == "email", F.concat(_syllables(digest, attempt + 10, LATIN), F.lit("@example.com")))
        .when(kind == "address", F.concat_ws(".", (octets[0] % 223 + 1).cast("string"), *[o.cast("string") for o in octets[1:]]))
        .when(kind == "male", name(3, 1))
        .when(kind == "female", name(3, 2))
        .when(kind == "either", name(3, 3))
        .when(kind == "family", name(4, 4))
        .otherwise(_other_number(_digits(value), key))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for the distinct values of column ``entity``, without collisions.

    Numbers are permuted, so two of a length never share a surrogate, however many there are. A name or
    address that another entity of its kind has already, or that is itself an entity of the
    corpus, is drawn again until all are distinct.
    """
    kind = F.substring_index("entity", ":", 1)
    every = materialize(entities.select("entity").distinct())
    permuted = kind.isin("number", "phone", "account")
    numbers = every.where(permuted).select("entity", _surrogate(F.col("entity"), F.lit(0), key).alias("surrogate"))
    named = every.where(~permuted).withColumn("attempt", F.lit(0))
    while True:
        drawn = named.withColumn("surrogate", _surrogate(F.col("entity"), F.col("attempt"), key))
        taken = Window.partitionBy(kind, "surrogate").orderBy("entity")
        real = named.select(F.col("entity").alias("real"))
        drawn = drawn.withColumn("again", F.row_number().over(taken) > 1).join(
            real, F.concat(kind, F.lit(":"), "surrogate") == F.col("real"), "left"
        )
        drawn = materialize(drawn.select("entity", "attempt", "surrogate", (F.col("again") | F.col("real").isNotNull()).alias("again")))
        if drawn.where("again").isEmpty():
            return drawn.select("entity", "surrogate").union(numbers)
        named = drawn.select("entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _filled(found: Column, digits: Column) -> Column:
    """``found`` with its last digits replaced in place by ``digits``."""
    skip = F.length(_digits(found)) - F.length(digits)
    return F.aggregate(
        F.split(found, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("n")),
        lambda a, c: F.struct(
            F.concat(a["text"], F.when(c.rlike(r"\d") & (a["n"] > skip), F.substring(digits, a["n"] - skip, F.lit(1))).otherwise(c)).alias("text"),
            (a["n"] + c.rlike(r"\d").cast("int")).alias("n"),
        ),
        lambda a: a["text"],
    )


def _with_known_names(names: Column) -> Column:
    """The pattern of all personal data in a text, with the names among the entities ``names`` on their own."""
    people = F.filter(F.map_keys(names), lambda e: e.rlike("^(?:male|female|either|family):"))
    # In descending order a name comes before those that it begins with.
    known = F.sort_array(F.array_distinct(F.transform(people, lambda e: F.substring_index(e, ":", -1))), asc=False)
    alone = F.concat(F.lit(rf"{ANY}|(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}\p{{N}}])(?:"), F.array_join(known, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    return F.when(F.size(known) > 0, alone).otherwise(F.lit(ANY))


def _replacement(found: Column, names: Column) -> Column:
    kind = _kind(found)
    alone = F.coalesce(*[names[F.concat(F.lit(f"{part}:"), found)] for part in ("family", "male", "female", "either")])
    parts = F.transform(_entities(found), lambda e: names[e])
    title = F.regexp_extract(found, rf"^(?:{TITLES}\.? )+", 0)
    plain = F.array_join(parts, " ")
    # Names in capitals stay so.
    like = lambda text, name: F.when(text.rlike(r"^[^\p{Ll}]{2,}$"), F.upper(name)).otherwise(name)
    return (
        F.when(found.rlike(f"^{NAME}$"), like(found, alone))
        .when(kind == "person", F.concat(title, like(F.replace(found, title, F.lit("")), plain)))
        .when(kind == "email", F.when(found == F.upper(found), F.upper(plain)).otherwise(plain))
        .when(kind == "address", plain)
        .otherwise(_filled(found, plain))
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """(row, clean, entities): each row of ``docs``, its text with surrogates, and their number.

    Found are e-mail and network addresses, phone, card, social-security and bank-account
    numbers, and names after a title, which are then also found alone in the same text. Texts without any, NULL and empty ones stay as they are
    and never leave their task. Of the others, the distinct entities are exchanged to choose
    surrogates; a text that occurs often looks up its surrogates once.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"))
    likely = F.col("text").rlike(MARKS) | F.col("text").rlike(PATTERNS["person"])
    hit = F.when(likely, F.col("text").rlike(ANY)).otherwise(F.lit(False))
    matches = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = rows.where(hit).select("row", "text", F.sha2("text", 256).alias("text_key"))
    mentions = materialize(
        found.select("text_key", F.explode(F.array_distinct(F.flatten(F.transform(matches, _entities)))).alias("entity")).distinct()
    )
    chosen = small_or_shuffled(surrogates(mentions, key))
    names = small_or_shuffled(
        mentions.join(chosen, "entity").groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("names"))
    )
    every = F.regexp_extract_all("text", "pattern", F.lit(0))
    between = F.split("text", F.col("pattern"), -1)
    replaced = F.concat(F.transform(every, lambda m: _replacement(m, F.col("names"))), F.array(F.lit("")))
    clean = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, b)), "")
    known = found.join(names, "text_key").withColumn("pattern", _with_known_names(F.col("names")))
    changed = known.select("row", clean.alias("clean"), F.size(every).alias("entities"))
    return rows.where(~hit).select("row", F.col("text").alias("clean"), F.lit(0).alias("entities")).unionByName(changed)


def documents_without_personal_data(spark, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key is the session's ``spark.farelake.surrogates.key``. Keep it secret, and use it again for
    surrogates that match those of an earlier run. Without it each run draws a key of its own.
    """
    key = spark.conf.get("spark.farelake.surrogates.key", None) or secrets.token_hex(32)
    done = replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), key)
    return done.select("row.doc_id", F.col("clean").alias("text"), "entities")
