"""Analytic reports against reference SQL; approximate jobs against exact counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans.analytics_sql import analytics_sql
from farelake.plans.connections import AIRLINE_INTERLINE_SHARE_SQL
from farelake.operators.sketches import heavy_hitters
from farelake.plans.approximate import stratified_itinerary_sample
from tests.helpers import duckdb_rows, spark_rows

ROUTE = ["startingAirport", "destinationAirport"]


@pytest.mark.parametrize("name", sorted(analytics_sql()))
def test_matches_reference_sql(spark, sf001, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    assert got == duckdb_rows(sf001, analytics_sql()[name])


def test_approx_quantiles_within_rank_error(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    fares = {}
    for r in clean.select(*ROUTE, F.col("totalFare").cast("double").alias("f")).collect():
        fares.setdefault((r[0], r[1]), []).append(r[2])
    for r in jobs.route_fare_quantiles_approx(spark, sf001).collect():
        values = fares[(r.startingAirport, r.destinationAirport)]
        n = len(values)
        for q, got in ((0.5, r.p50_total_fare), (0.9, r.p90_total_fare)):
            at_or_below = sum(1 for v in values if v <= got)
            assert (q - 0.01) * n <= at_or_below <= (q + 0.01) * n + 1


def test_approx_distinct_legs_within_error(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in jobs.route_distinct_legs(spark, sf001).collect()}
    for r in jobs.route_distinct_legs_approx(spark, sf001).collect():
        e = exact[(r.startingAirport, r.destinationAirport)]
        bound = 2 if e < 40 else 0.05 * e
        assert abs(r.approx_distinct_legs - e) <= bound


def test_heavy_hitters_laws(spark, odd):
    clean = jobs.cleaned(spark, odd)
    n = clean.count()
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy(*ROUTE).count().collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.heavy_hitter_routes_approx(spark, odd).collect()}
    for route, count in exact.items():
        if count >= 0.01 * n:
            assert route in got
        if count < 0.005 * n:
            assert route not in got
    for route, approx in got.items():
        assert abs(approx - exact[route]) <= 0.001 * n


def test_stratified_sample_laws(spark, odd):
    clean = jobs.cleaned(spark, odd)
    rows = clean.select("id", "legId", "flightDate", *ROUTE, "totalFare")
    sample = stratified_itinerary_sample(clean)
    sizes = Counter((r[0], r[1]) for r in sample.select(*ROUTE).collect())
    for r in rows.groupBy(*ROUTE).count().collect():
        want = max(1, int(r["count"] * 0.01 + 0.5))
        assert sizes[(r[0], r[1])] == want
    population = Counter(tuple(r) for r in rows.collect())
    drawn = Counter(tuple(r) for r in sample.collect())
    assert all(population[k] >= v for k, v in drawn.items())
    again = Counter(tuple(r) for r in stratified_itinerary_sample(jobs.cleaned(spark, odd)).collect())
    assert again == drawn


def test_heavy_hitters_reports_big_routes(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    n = clean.count()
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy(*ROUTE).count().collect()}
    share = 0.002
    got = {(r[0], r[1]): r[2] for r in heavy_hitters(clean, ROUTE, share=share, floor=share / 2).collect()}
    assert got
    assert got == {k: v for k, v in exact.items() if v >= share * n}


def test_airline_interline_share_matches_sql(spark, odd):
    got = spark_rows(jobs.airline_interline_share(spark, odd))
    assert got == duckdb_rows(odd, AIRLINE_INTERLINE_SHARE_SQL)
