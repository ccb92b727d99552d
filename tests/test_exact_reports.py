"""The fare and trip reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from farelake.plans import analytics, cleaning, connections, reports

SCHEMA = """id string, legId string, searchDate date, flightDate date, startingAirport string, destinationAirport string,
isNonStop boolean, totalFare decimal(12,2), seatsRemaining int, totalTravelDistance int"""
# 2 March 2026 is a Monday, 5 April 2026 a Sunday. The fourth row occurs twice.
ROWS = [
    ("1", "a1", "2026-03-01", "2026-03-02", "AAA", "BBB", True, "100", 9, 500),
    ("2", "a2", "2026-02-28", "2026-03-02", "AAA", "BBB", False, "100", 3, 0),
    ("3", "a1", "2026-02-28", "2026-03-02", "AAA", "BBB", True, "160", 3, 500),
    ("4", "a3", "2026-04-05", "2026-04-05", "AAA", "CCC", True, "49.99", 9, 250),
    ("4", "a3", "2026-04-05", "2026-04-05", "AAA", "CCC", True, "49.99", 9, 250),
    ("5", "b1", "2026-03-01", "2026-03-02", "BBB", "AAA", False, "360", 1, 900),
]

day = datetime.date.fromisoformat
MARCH_2, APRIL_5 = day("2026-03-02"), day("2026-04-05")
FEBRUARY_28, MARCH_1 = day("2026-02-28"), day("2026-03-01")

EXPECTED = {
    "route_fare_percentiles": [("AAA", "BBB", 3, 100.0, 148.0), ("AAA", "CCC", 2, 49.99, 49.99), ("BBB", "AAA", 1, 360.0, 360.0)],
    "route_distinct_legs": [("AAA", "BBB", 2, 3), ("AAA", "CCC", 1, 2), ("BBB", "AAA", 1, 1)],
    "fare_by_days_ahead": [(0, True, 49.99, 2), (1, False, 360.0, 1), (1, True, 100.0, 1), (2, False, 100.0, 1), (2, True, 160.0, 1)],
    "cheapest_itinerary_per_route_day": [
        ("AAA", "BBB", MARCH_2, "a1", 100.0, 3), ("AAA", "CCC", APRIL_5, "a3", 49.99, 2), ("BBB", "AAA", MARCH_2, "b1", 360.0, 1),
    ],
    "top_routes_by_income": [(1, "AAA", "BBB", 360.0, 3), (2, "BBB", "AAA", 360.0, 1), (3, "AAA", "CCC", 99.98, 2)],
    "leg_fare_changes": [
        ("a1", FEBRUARY_28, 160.0, None, None), ("a1", MARCH_1, 100.0, 160.0, -60.0), ("a2", FEBRUARY_28, 100.0, None, None),
        ("a3", APRIL_5, 49.99, None, None), ("b1", MARCH_1, 360.0, None, None),
    ],
    "nonstop_fare_premium": [
        ("AAA", "BBB", 2, 1, 130.0, 100.0, 30.0), ("AAA", "CCC", 2, 0, 49.99, None, None), ("BBB", "AAA", 0, 1, None, 360.0, None),
    ],
    "route_monthly_rollup": [
        (0, "AAA", "BBB", "2026-03", 360.0, 3), (0, "AAA", "CCC", "2026-04", 99.98, 2), (0, "BBB", "AAA", "2026-03", 360.0, 1),
        (1, "AAA", None, "2026-03", 360.0, 3), (1, "AAA", None, "2026-04", 99.98, 2), (1, "BBB", None, "2026-03", 360.0, 1),
        (2, "AAA", None, None, 459.98, 5), (2, "BBB", None, None, 360.0, 1), (3, None, None, None, 819.98, 6),
    ],
    "weekday_fare_profile": [("AAA", 1, 120.0, 3), ("AAA", 7, 49.99, 2), ("BBB", 1, 360.0, 1)],
    "fare_per_mile_by_route": [("AAA", "BBB", 260.0, 1000, 0.26), ("AAA", "CCC", 99.98, 500, 0.19996), ("BBB", "AAA", 360.0, 900, 0.4)],
    "fare_by_seats_remaining": [(1, False, 360.0, 1), (3, False, 100.0, 1), (3, True, 160.0, 1), (9, True, 66.66, 3)],
    "route_fare_histogram": [("AAA", "BBB", 100, 2), ("AAA", "BBB", 150, 1), ("AAA", "CCC", 0, 2), ("BBB", "AAA", 350, 1)],
    "airport_destination_counts": [("AAA", 2, 5), ("BBB", 1, 1)],
}


def itineraries(spark, rows=ROWS):
    typed = [(i, leg, day(searched), day(flies), a, b, ns, Decimal(fare), seats, miles) for i, leg, searched, flies, a, b, ns, fare, seats, miles in rows]
    return spark.createDataFrame(typed, SCHEMA)


def values(df) -> list[tuple]:
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, name):
    assert values(getattr(analytics, name)(itineraries(spark))) == sorted(EXPECTED[name], key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_on_an_empty_table(spark, name):
    assert getattr(analytics, name)(itineraries(spark, [])).collect() == []


def test_durations_are_listed_as_written(spark):
    raw = spark.createDataFrame([("PT5H",), ("PT5H",), ("P1DT1M",), ("soon",), (None,)], "travelDuration string")
    assert values(cleaning.travel_duration_catalog(raw)) == sorted([("PT5H", 300, 2), ("P1DT1M", 1441, 1), ("soon", None, 1), (None, None, 1)], key=repr)


def test_interline_share_leaves_out_unknown_airlines(spark):
    codes = [("RD", "RD"), ("RD", "BL"), ("RD", "rd"), ("RD", ""), (None, "RD"), ("BL", "BL")]
    trips = spark.createDataFrame(codes, "firstSegmentAirlineCode string, secondSegmentAirlineCode string")
    assert values(connections.airline_interline_share(trips)) == [("BL", 1, 0, 0.0), ("RD", 3, 2, 66.666666667)]


@pytest.mark.parametrize("popular", [1, 5, 1000])
def test_running_income_does_not_depend_on_how_popular_fares_are_split(spark, popular):
    # Two fares of one band that many legs share, others around them, and repeated rows.
    rows = [(str(i), f"{i * 37 % 256:02x}{i % 5}", "2026-03-01", f"2026-03-0{1 + i % 2}", "AAA", "BBB", True, ("101", "105", "105", "105", "107", "109", "109")[i % 7], 1, 1) for i in range(120)]
    rows += rows[:20]
    key = lambda r: (r[3], Decimal(r[7]), r[1])
    expected = sorted((r[1], "AAA", "2026-03", float(r[7]), float(sum(Decimal(o[7]) for o in rows if key(o) <= key(r)))) for r in rows)
    got = reports.airport_running_income(itineraries(spark, rows), popular_rows=popular)
    assert sorted(map(tuple, got.collect())) == expected
