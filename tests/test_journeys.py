"""Journey fares, connections and the fare index: against their SQL, and on rows worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import duckdb
import pytest

from farelake import jobs
from farelake.plans import analytics, connections
D = datetime.date
CLEAN = "legId string, startingAirport string, destinationAirport string, flightDate date, isNonStop boolean, totalFare decimal(12,2)"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    """A folder of tables, and a DuckDB connection with their cleaned rows."""
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("t", jobs.transformed(spark, folder).toArrow())
    con.execute("CREATE VIEW c AS SELECT * FROM t")
    con.execute("CREATE VIEW cs AS SELECT * FROM t WHERE searchDate IS NOT NULL")
    typed = connections.typed_trips(spark.read.parquet(f"{folder}/trip_segments.parquet"))
    con.register("typed", typed.toArrow())
    con.execute("CREATE VIEW trips AS SELECT *, departureDay AS day FROM typed")
    return folder, con


def fares(spark, rows):
    return spark.createDataFrame([(leg, a, b, D.fromisoformat(day), stop, Decimal(fare)) for leg, a, b, day, stop, fare in rows], CLEAN)


def test_index_ignores_a_changed_mix(spark):
    # A dear product appears in the second month, a month is missing, and one price doubles in the third.
    rows = [("AAA", True, 1, "10"), ("AAA", True, 2, "10"), ("BBB", True, 2, "900"), ("AAA", True, 4, "20"), ("BBB", True, 4, "900"), ("CCC", True, 5, "7")]
    data = [("ORG", to, stop, D(2026, m, 3), D(2026, m, 1), Decimal(fare)) for to, stop, m, fare in rows]
    table = spark.createDataFrame(data, "startingAirport string, destinationAirport string, isNonStop boolean, flightDate date, searchDate date, totalFare decimal(12,2)")
    got = {r.searchMonth: (r.matched_products, r.price_ratio and round(r.price_ratio, 9), round(r.fare_index, 6)) for r in analytics.like_for_like_fare_index(table).collect()}
    root2 = 2**0.5
    assert got == {
        "2026-01": (0, None, 100.0), "2026-02": (1, 1.0, 100.0), "2026-04": (2, round(root2, 9), round(100 * root2, 6)), "2026-05": (0, None, round(100 * root2, 6)),
    }
