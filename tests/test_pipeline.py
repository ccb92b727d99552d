"""Zones, the nightly run, database export and the latest-offer merge."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans import cleaning
from farelake.session import scratch, shared_dir
from farelake.sources.files import read_input, write_zone
from farelake.sources.zones import derived_zone


def test_quarantine_and_clean_partition_the_input(spark, odd):
    raw = jobs.raw_itineraries(spark, odd)
    assert cleaning.quarantine_bad_itineraries(raw).count() + cleaning.clean_itineraries(raw).count() == raw.count()


def test_dedupe_copies_sum_to_input(spark, odd):
    raw = jobs.raw_itineraries(spark, odd)
    deduped = cleaning.dedupe_raw_itineraries(raw)
    assert deduped.agg(F.sum("copies")).first()[0] == raw.count()
    assert deduped.count() == raw.distinct().count()


def test_quality_profile_counts(spark, odd):
    raw = jobs.raw_itineraries(spark, odd)
    prof = {r.column_name: r for r in cleaning.itinerary_quality_profile(raw).collect()}
    assert len(prof) == 15
    assert prof["totalFare"].null_count == raw.where(F.col("totalFare").isNull() | (F.trim("totalFare") == "")).count()
    assert prof["legId"].distinct_count == raw.select("legId").where("legId is not null").distinct().count()
    assert prof["id"].invalid_count == 0


def test_transformed_zone_follows_the_export(spark, sf001, tmp_folder):
    source = f"{tmp_folder}/export"
    jobs.raw_itineraries(spark, sf001).limit(50).write.parquet(source)
    first = derived_zone(spark, source, "t", lambda: spark.read.parquet(source))
    assert derived_zone(spark, source, "t", lambda: spark.read.parquet(source)) == first
    jobs.raw_itineraries(spark, sf001).limit(70).write.mode("overwrite").parquet(source)
    second = derived_zone(spark, source, "t", lambda: spark.read.parquet(source))
    assert second != first
    assert spark.read.parquet(second).count() == 70


def test_input_is_dealt_out_only_on_request(spark, sf001):
    splits = read_input(spark, sf001, "itineraries").rdd.getNumPartitions()
    spark.conf.set("spark.farelake.input.partitions", splits + 3)
    try:
        assert read_input(spark, sf001, "itineraries").rdd.getNumPartitions() == splits + 3
    finally:
        spark.conf.unset("spark.farelake.input.partitions")


def test_csv_zones_are_refused(spark, tmp_folder):
    with pytest.raises(ValueError):
        write_zone(spark.range(1), f"{tmp_folder}/zone", "csv")


def test_jobs_go_on_from_their_last_run(spark, odd, tmp_folder):
    spark.conf.set("spark.farelake.output.dir", tmp_folder)
    try:
        first = jobs.stream_fleet_usage(spark, odd).collect()
        assert Counter(jobs.stream_fleet_usage(spark, odd).collect()) == Counter(first)
        offers = jobs.leg_latest_fare_upsert(spark, odd).count()
        assert jobs.leg_latest_fare_upsert(spark, odd).count() == offers
        rows = jobs.ingest_raw_itineraries(spark, odd).count()
        assert jobs.ingest_raw_itineraries(spark, odd).count() == rows
    finally:
        spark.conf.unset("spark.farelake.output.dir")


def test_scratch_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = scratch(spark, "job"), scratch(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
