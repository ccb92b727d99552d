"""Column functions on small hand-built inputs."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import columns as C
from farelake.operators.filters import cast_columns, connecting_only, drop_incomplete, exclude_sentinel

DURATIONS = [
    ("PT2H29M", 149, 149),
    ("PT2H0M", 120, 120),
    ("P1DT3H5M", 1625, 1625),
    ("PT5H", 300, None),
    ("PT45M", 45, None),
    ("P1DT30M", 1470, None),
    ("P1D", 1440, None),
    ("P12DT1H1M", 17341, 17341),
    ("  PT1H1M ", 61, 61),
    ("PT1H30M15S", None, None),
    ("P", None, None),
    ("PT", None, None),
    ("unknown", None, None),
    ("2h 35m", None, None),
    ("pt5h", None, None),
    ("", None, None),
    (None, None, None),
    ("PT99999999999999999999M", None, None),
    ("PT2147483647M", 2147483647, None),
    ("PT2147483648M", None, None),
    ("PT00000000000000000000005M", 5, None),
]


@pytest.mark.parametrize("text,minutes,strict", DURATIONS)
def test_duration_minutes(spark, text, minutes, strict):
    df = spark.createDataFrame([(text,)], "d string")
    row = df.select(C.duration_minutes("d").alias("a"), C.duration_minutes("d", True).alias("b")).first()
    assert (row.a, row.b) == (minutes, strict)


def test_lenient_numbers_and_flags(spark):
    rows = [(" 947.0 ", "217.405", "TRUE"), ("-3.7", "N/A", "false"), ("x", "NaN", "yes"), (None, "Infinity", None)]
    df = spark.createDataFrame(rows, "n string, m string, f string")
    got = df.select(C.whole_number("n"), C.money("m").cast("string"), C.flag("f")).collect()
    assert [tuple(r) for r in got] == [(947, "217.41", True), (-3, None, False), (None, None, None), (None, None, None)]


def test_iso_date_only_dashed_form(spark):
    df = spark.createDataFrame([("2026-03-01",), ("2026/03/01",), (" 2026-03-02 ",), ("2026-02-30",)], "d string")
    got = [r[0] for r in df.select(C.iso_date("d")).collect()]
    assert got == [datetime.date(2026, 3, 1), None, datetime.date(2026, 3, 2), None]


def test_window_label_is_utc_text(spark):
    df = spark.createDataFrame([("2026-05-03T23:30:00.000-04:00",)], "t string")
    ts = df.select(C.parse_offset_timestamp("t").alias("ts"))
    label = ts.select(C.window_label(F.window("ts", "1 day")).alias("w")).first().w
    assert label == "2026-05-04T00:00:00.000Z,2026-05-05T00:00:00.000Z"
    assert ts.select(C.utc_day("ts")).first()[0] == datetime.date(2026, 5, 4)


def test_cast_columns_and_filters(spark):
    df = spark.createDataFrame([("1.9", "False", "NULL"), ("x", "true", None), ("3", "TRUE", "Jet")], "n string, f string, e string")
    typed = cast_columns(df, {"n": T.IntegerType(), "f": T.BooleanType()})
    assert [tuple(r) for r in typed.collect()] == [(1, False, "NULL"), (None, True, None), (3, True, "Jet")]
    assert drop_incomplete(typed).count() == 2
    assert [r.e for r in exclude_sentinel(typed, "e").collect()] == ["Jet"]
    assert [r.n for r in connecting_only(typed, "f").collect()] == [1]


def test_cast_columns_money_and_dates(spark):
    df = spark.createDataFrame([(" 12.345 ", "2026-03-01"), ("N/A", "soon")], "m string, d string")
    typed = cast_columns(df, {"m": T.DecimalType(12, 2), "d": T.DateType()})
    assert [(None if r.m is None else str(r.m), r.d) for r in typed.collect()] == [
        ("12.35", datetime.date(2026, 3, 1)),
        (None, None),
    ]
