"""Message decoding, publishing round trips, quarantine, retries and late records."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from farelake import jobs
from farelake.schemas import TOPIC_RECORD_SCHEMA, TRIP_COLUMNS
from farelake.sources.messages import (
    decode_messages,
    encode_trips,
    message_text,
    publish_messages,
    split_fields,
)


def make_records(spark, lines):
    rows = [
        (None, None if v is None else v.encode("utf-8"), "t", p, o, datetime.datetime(2026, 1, 1, 0, 0, s), 0)
        for (p, o, s, v) in lines
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


GOOD = ("1,L1,2026-05-03T08:15:00.000-05:00,2026-05-03T12:00:00.000-05:00,2026-05-03T10:00:00.000-05:00,"
        "2026-05-03T14:00:00.000-05:00,HUB,DST,ORG,HUB,Air,Air,AA,AA,Jet 1,Jet 2,6300,7200,500,600,coach")


def test_decode_shifted_short_bad_and_empty_lines(spark):
    shifted = GOOD.replace("Jet 1", "Jet, winglets")
    short = ",".join(GOOD.split(",")[:5])
    bad = GOOD.replace("6300", "6300s")
    recs = make_records(spark, [(0, 0, 0, GOOD), (0, 1, 1, shifted), (0, 2, 2, short), (0, 3, 3, bad), (0, 4, 4, "")])
    rows = {r.offset: r for r in decode_messages(recs).collect()}
    assert rows[0].firstSegmentDurationInSeconds == 6300
    assert rows[0].firstSegmentDepartureTimeRaw == datetime.datetime(2026, 5, 3, 13, 15)
    assert rows[1].firstSegmentEquipmentDescription == "Jet"
    assert rows[1].secondSegmentEquipmentDescription == " winglets"
    assert rows[2].firstSegmentArrivalTimeRaw is not None and rows[2].secondSegmentArrivalTimeRaw is None
    assert rows[3].firstSegmentDurationInSeconds is None and rows[3].secondSegmentDurationInSeconds == 7200
    assert all(rows[4][c] is None for c in TRIP_COLUMNS)


def test_publish_round_trip_keeps_field_texts(spark, sf001):
    # Invented trips with a comma, a quote and an empty field, besides the replay file rows.
    extra = spark.createDataFrame(
        [tuple(["9", "L9", "", "", "", "", "A", "B", "C", "D", 'Air "X"', "Air, Y", "", "", "Jet, long", "",
                "", "", "", "", "coach"])],
        ", ".join(f"`{c}` string" for c in TRIP_COLUMNS),
    )
    trips = jobs.read_table(spark, sf001, "trip_segments").unionByName(extra)
    lines = encode_trips(trips).withColumn("value", F.col("value").cast("binary"))
    recs = lines.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = recs.select(split_fields(message_text("value")).alias("f")).select("f.*")
    want = trips.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in TRIP_COLUMNS])
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_publish_to_text_files_round_trips(spark, sf001, tmp_folder):
    trips = jobs.read_table(spark, sf001, "trip_segments")
    publish_messages(trips, sink="text", path=f"{tmp_folder}/lines")
    lines = spark.read.text(f"{tmp_folder}/lines")
    assert lines.count() == trips.count()
    decoded = lines.select(split_fields(F.col("value")).alias("f")).select("f.*")
    want = trips.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in TRIP_COLUMNS])
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
