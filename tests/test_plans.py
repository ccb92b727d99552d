"""Physical plan properties: no Python evaluation, pruned scans, no global window over rows."""

from __future__ import annotations

import pytest

from farelake import jobs
from farelake.operators.joins import attach

ROW_LEVEL = ["fare_vs_route_avg", "route_distance_bounds", "airport_running_income", "airport_avg_fare_rank"]
GROUPED = [
    "route_avg_base_fare",
    "route_duration_stats",
    "route_daily_cumulative_income",
    "airport_non_stop_rank",
    "monthly_route_max_fare_rank",
    "airport_monthly_cumulative_income",
    "route_fare_percentiles",
    "cheapest_itinerary_per_route_day",
    "route_monthly_rollup",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL + GROUPED + ["clean_itineraries", "decode_segment_messages"])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_row_level_reports_never_gather_rows_in_one_partition(spark, sf001, name):
    assert "SinglePartition" not in plan_of(getattr(jobs, name)(spark, sf001))


def test_report_scans_are_pruned(spark, sf001):
    df = jobs.route_avg_base_fare(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("seatsRemaining" not in line and "legId" not in line for line in scans)


def test_large_side_is_joined_by_shuffle(spark):
    rows = spark.range(1000).selectExpr("id % 10 AS k", "id AS v")
    side = rows.groupBy("k").count()
    small = attach(rows, side, ["k"])
    assert "BroadcastHashJoin" in plan_of(small)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = attach(rows, side, ["k"], row_limit=5)
        assert "BroadcastHashJoin" not in plan_of(large)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert sorted(map(tuple, large.collect())) == sorted(map(tuple, small.collect()))
