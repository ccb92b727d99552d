"""Hand-made rows with results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from farelake.functions.columns import duration_minutes, flag, iso_date, utc_text
from farelake.operators.sampling import stratified_sample
from farelake.plans import analytics
from farelake.sources.messages import field_count, split_fields


def fares(spark, rows):
    """Cleaned itineraries from (destination, day, fare); ids count from 0."""
    data = [(str(i), f"leg{i}", "AAA", to, datetime.date.fromisoformat(day), Decimal(fare)) for i, (to, day, fare) in enumerate(rows)]
    return spark.createDataFrame(
        data, "id string, legId string, startingAirport string, destinationAirport string, flightDate date, totalFare decimal(12,2)"
    )


def test_a_fare_exactly_three_deviations_away_is_no_outlier(spark):
    # Nine fares of 0.10 and one other: always exactly three deviations from the mean.
    exact = [("BBB", "2026-03-01", "0.10")] * 9 + [("BBB", "2026-03-01", "7.77")]
    beyond = [("CCC", "2026-03-01", "100")] * 10 + [("CCC", "2026-03-01", "210")]
    got = analytics.fare_outliers_by_route(fares(spark, exact + beyond)).collect()
    assert [(r.id, r.route_mean) for r in got] == [("20", 110.0)]


def test_a_month_without_fares_gives_no_change(spark):
    rows = [("BBB", "2026-03-01", "0"), ("BBB", "2026-04-01", "50"), ("BBB", "2026-06-01", "75"), ("BBB", "2026-07-01", "100")]
    got = {r.month: (r.previous_month_avg, r.pct_change) for r in analytics.monthly_route_fare_trend(fares(spark, rows)).collect()}
    assert got["2026-04"] == (0.0, None)
    assert got["2026-06"] == (None, None)
    assert got["2026-07"][0] == 75.0 and abs(got["2026-07"][1] - 100 / 3) < 1e-9


def test_any_white_space_around_values_is_ignored(spark):
    df = spark.createDataFrame([("\tPT5H\n", "\u00a0True\r", "\t2026-03-01 ")], "d string, f string, day string")
    assert tuple(df.select(duration_minutes("d"), flag("f"), iso_date("day")).first()) == (300, True, datetime.date(2026, 3, 1))


def test_utc_text_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
    try:
        got = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(1776988800))).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2026-04-24T00:00:00.000Z"


def test_a_line_with_too_many_fields_is_cut(spark):
    line = spark.range(1).select(F.concat(F.lit("7,leg"), F.repeat(F.lit(","), 25_000)).alias("v"))
    assert line.select(split_fields(F.col("v")).getField("legId").alias("leg")).first().leg == "leg"


def test_long_quoted_fields_stay_whole(spark):
    # Invented lines of 21 fields whose equipment holds many commas or quotes.
    for part in ("a,", '""'):
        line = spark.range(1).select(F.concat(F.lit("7,leg" + "," * 13 + '"'), F.repeat(F.lit(part), 25_000), F.lit('",Jet,60' + "," * 4)).alias("v"))
        fields = split_fields(F.col("v"))
        got = line.select(F.length(fields["firstSegmentEquipmentDescription"]), fields["secondSegmentEquipmentDescription"], fields["firstSegmentDurationInSeconds"], field_count(F.col("v"))).first()
        assert tuple(got) == (50_000 if part == "a," else 25_000, "Jet", "60", 21)


def test_fields_are_counted_outside_quotes(spark):
    lines = {"": 1, ",": 2, 'a,"b,c",d': 3, '"a ""b"", c",d': 2, '5" pipe,x,6" hose': 3, '"" ,': 2}
    df = spark.createDataFrame([(k,) for k in lines], "v string")
    assert {r.v: r.n for r in df.select("v", field_count(F.col("v")).alias("n")).collect()} == lines


def test_sample_does_not_depend_on_partitions(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), (F.col("id") % 400).alias("v"))
    samples = [sorted(map(tuple, stratified_sample(df.repartition(n), ["k"], 0.1, seed=5).collect())) for n in (1, 7)]
    assert samples[0] == samples[1]
    assert [sum(r[0] == k for r in samples[0]) for k in range(3)] == [33, 33, 33]
