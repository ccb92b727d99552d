"""The ten reports on a hand-built cleaned table with ties, repeats and several months."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from farelake.plans import reports
from farelake.schemas import CLEAN_ITINERARY_SCHEMA

D = datetime.date
# Invented itineraries: a repeated row (a), a tie on Q8's sort keys, routes in both directions.
ROWS = [
    ("1", "a", D(2024, 1, 10), "ATL", "BOS", 150, 0, True, Decimal("80.00"), Decimal("100.00"), 9, 950),
    ("1", "a", D(2024, 1, 10), "ATL", "BOS", 150, 0, True, Decimal("80.00"), Decimal("100.00"), 9, 950),
    ("2", "b", D(2024, 2, 5), "ATL", "BOS", 300, 0, False, Decimal("170.00"), Decimal("220.00"), 9, 1200),
    ("3", "c", D(2024, 1, 20), "ATL", "DEN", 200, 0, False, Decimal("70.00"), Decimal("100.00"), 9, 1300),
    ("4", "c", D(2024, 1, 20), "ATL", "DEN", 200, 0, False, Decimal("60.00"), Decimal("80.00"), 9, 1300),
    ("5", "d", D(2024, 1, 15), "BOS", "ATL", 160, 0, True, Decimal("250.00"), Decimal("300.00"), 9, 950),
    ("6", "e", D(2024, 3, 1), "DEN", "ATL", 180, 0, True, Decimal("90.00"), Decimal("120.00"), 9, 1200),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(ROWS, CLEAN_ITINERARY_SCHEMA)


def by_route(rows, value_cols):
    return {(r["startingAirport"], r["destinationAirport"]): tuple(r[c] for c in value_cols) for r in rows}


def test_route_avg_base_fare(clean):
    got = by_route(reports.route_avg_base_fare(clean).collect(), ["avgBaseFare"])
    assert got == {("ATL", "BOS"): (110.0,), ("ATL", "DEN"): (65.0,), ("BOS", "ATL"): (250.0,), ("DEN", "ATL"): (90.0,)}


def test_route_duration_stats(clean):
    got = by_route(reports.route_duration_stats(clean).collect(), ["minTravelDuration", "maxTravelDuration", "avgTravelDuration"])
    assert got[("ATL", "BOS")] == (150, 300, 200.0)


def test_fare_vs_route_avg(clean):
    got = sorted((r.legId, r.fareDifference) for r in reports.fare_vs_route_avg(clean).collect())
    assert got == sorted([("a", -40.0), ("a", -40.0), ("b", 80.0), ("c", 10.0), ("c", -10.0), ("d", 0.0), ("e", 0.0)])


def test_route_daily_cumulative_income(clean):
    got = {(r.startingAirport, r.destinationAirport, r.flightDate): (r.totalIncome, r.cumTotalFare)
           for r in reports.route_daily_cumulative_income(clean).collect()}
    assert got[("ATL", "BOS", D(2024, 1, 10))] == (200.0, 200.0)
    assert got[("ATL", "BOS", D(2024, 2, 5))] == (220.0, 420.0)
    assert got[("ATL", "DEN", D(2024, 1, 20))] == (180.0, 180.0)


def test_airport_non_stop_rank_ties_leave_gaps(clean):
    got = {r.startingAirport: (r.nonStopPercentage, r.airportRank) for r in reports.airport_non_stop_rank(clean).collect()}
    assert got == {"BOS": (100.0, 1), "DEN": (100.0, 1), "ATL": (40.0, 3)}


def test_route_distance_bounds_keeps_every_row(clean):
    got = reports.route_distance_bounds(clean).collect()
    assert len(got) == 7
    assert {(r.minTravelDistance, r.maxTravelDistance) for r in got if r.destinationAirport == "BOS"} == {(950, 1200)}


def test_monthly_route_max_fare_rank_tie_break(clean):
    got = {(r.month, r.startingAirport, r.destinationAirport): (r.maxTotalFare, r.fareRank)
           for r in reports.monthly_route_max_fare_rank(clean).collect()}
    assert got[("2024-01", "BOS", "ATL")] == (300.0, 1)
    assert got[("2024-01", "ATL", "BOS")] == (100.0, 2)
    assert got[("2024-01", "ATL", "DEN")] == (100.0, 3)


@pytest.mark.parametrize("band", [1, 25, 1000])
def test_airport_running_income_ties_share_a_total(clean, band):
    got = sorted(
        (r.legId, r.totalFare, r.cumulative_income) for r in reports.airport_running_income(clean, band).collect()
    )
    assert got == sorted([("a", 100.0, 200.0), ("a", 100.0, 200.0), ("b", 220.0, 600.0), ("c", 100.0, 380.0),
                          ("c", 80.0, 280.0), ("d", 300.0, 300.0), ("e", 120.0, 120.0)])


def test_airport_monthly_cumulative_income(clean):
    got = {(r.startingAirport, r.month): (r.total_income, r.cumulative_income)
           for r in reports.airport_monthly_cumulative_income(clean).collect()}
    assert got == {("ATL", "2024-01"): (380.0, 380.0), ("ATL", "2024-02"): (220.0, 600.0),
                   ("BOS", "2024-01"): (300.0, 300.0), ("DEN", "2024-03"): (120.0, 120.0)}


def test_airport_avg_fare_rank_counts_rows(clean):
    got = sorted((r.startingAirport, r.cumAvgTotalFare, r.airportRank) for r in reports.airport_avg_fare_rank(clean).collect())
    assert got.count(("ATL", 120.0, 1)) == 5
    assert ("DEN", 120.0, 1) in got
    assert ("BOS", 300.0, 7) in got
