"""Connection analytics over two-segment trips (the replay file of the trip topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import minutes_between, parse_offset_timestamp

# Reference SQL (DuckDB dialect) for the interline share over the ``trip_segments`` table.
AIRLINE_INTERLINE_SHARE_SQL = """
SELECT firstSegmentAirlineCode AS airline_code, count(*) AS trips,
  count(*) FILTER (WHERE secondSegmentAirlineCode <> firstSegmentAirlineCode) AS interline_trips,
  100.0 * count(*) FILTER (WHERE secondSegmentAirlineCode <> firstSegmentAirlineCode) / count(*) AS interline_share
FROM trip_segments
WHERE nullif(firstSegmentAirlineCode, '') IS NOT NULL AND nullif(secondSegmentAirlineCode, '') IS NOT NULL
GROUP BY 1
"""

# ``trips`` is the replay file with empty texts as NULL and its times as instants.
MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT firstSegmentDepartureAirportCode AS a, firstSegmentArrivalAirportCode AS b, firstSegmentDepartureTimeRaw AS dep, firstSegmentAirlineCode AS code FROM trips
  UNION ALL
  SELECT secondSegmentDepartureAirportCode, secondSegmentArrivalAirportCode, secondSegmentDepartureTimeRaw, secondSegmentAirlineCode FROM trips),
  n AS (SELECT a, b, dep, min(code) AS code FROM f WHERE dep IS NOT NULL GROUP BY ALL),
  m AS (SELECT * FROM trips WHERE secondSegmentDepartureTimeRaw < firstSegmentArrivalTimeRaw)
SELECT m.id, m.legId, m.firstSegmentArrivalAirportCode, m.secondSegmentArrivalAirportCode, m.firstSegmentArrivalTimeRaw, m.secondSegmentDepartureTimeRaw,
  n.dep, n.code, (floor(epoch(n.dep)) - floor(epoch(m.firstSegmentArrivalTimeRaw))) / 60.0
FROM m ASOF LEFT JOIN n ON n.a = m.firstSegmentArrivalAirportCode AND n.b = m.secondSegmentArrivalAirportCode AND n.dep >= m.firstSegmentArrivalTimeRaw
"""
# ``trips`` also has ``day``, the local date of the first departure as written.
TRIP_OFFER_RECONCILIATION_SQL = """
WITH o AS (SELECT * FROM c WHERE NOT isNonStop), k AS (SELECT * FROM trips WHERE legId IS NOT NULL),
  d AS (SELECT legId, bool_or(firstSegmentDepartureAirportCode <> startingAirport OR secondSegmentArrivalAirportCode <> destinationAirport OR day <> flightDate) AS differ
        FROM k JOIN o USING (legId) GROUP BY legId)
SELECT legId, coalesce(n, 0), coalesce(m, 0),
  CASE WHEN m IS NULL THEN 'trip_only' WHEN n IS NULL THEN 'offer_only' WHEN differ THEN 'conflict' ELSE 'match' END
FROM (SELECT legId, count(*) AS n FROM k GROUP BY legId) FULL JOIN (SELECT legId, count(*) AS m FROM o GROUP BY legId) USING (legId) LEFT JOIN d USING (legId)
"""


def airline_interline_share(trips: DataFrame) -> DataFrame:
    """Per first-segment airline: trips, trips continuing on another airline, and their share.

    Airline codes are compared as exact text; trips missing either code (empty or NULL) are
    left out. The share is on a 0-100 scale.
    """
    first = F.nullif(F.col("firstSegmentAirlineCode"), F.lit(""))
    second = F.nullif(F.col("secondSegmentAirlineCode"), F.lit(""))
    known = trips.where(first.isNotNull() & second.isNotNull())
    agg = known.groupBy(first.alias("airline_code")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(second != first).alias("interline_trips"),
    )
    return agg.select(
        "airline_code",
        F.col("trips").cast("bigint"),
        F.col("interline_trips").cast("bigint"),
        (F.lit(100.0) * F.col("interline_trips") / F.col("trips")).alias("interline_share"),
    )


def typed_trips(trips: DataFrame) -> DataFrame:
    """The replay file's trips with empty texts as NULL and the four times as instants.

    ``departureDay`` is the local date written in the first departure.
    """
    given = {c: F.nullif(F.col(c), F.lit("")) for c in trips.columns}
    times = {c: parse_offset_timestamp(given[c]) for c in trips.columns if c.endswith("TimeRaw")}
    first = "firstSegmentDepartureTimeRaw"
    day = F.when(times[first].isNotNull(), F.left(F.col(first), F.lit(10)).try_cast("date"))
    return trips.select(*[c.alias(n) for n, c in {**given, **times}.items()], day.alias("departureDay"))


def rebook_missed_connections(trips: DataFrame) -> DataFrame:
    """For each trip whose onward flight leaves before the first one lands, the next flight to its destination.

    Every segment of ``trips`` (see :func:`typed_trips`) is a flight on offer, however long the wait.
    Flights and arrivals are reduced to one row for each route and instant, and a window along
    the time line finds the next flight. If several leave at once, the smallest airline code counts.
    """
    route = ["connectionAirport", "destinationAirport"]
    flights = [
        trips.select(
            F.col(f"{n}SegmentDepartureAirportCode").alias(route[0]), F.col(f"{n}SegmentArrivalAirportCode").alias(route[1]),
            F.col(f"{n}SegmentDepartureTimeRaw").alias("at"), F.col(f"{n}SegmentAirlineCode").alias("code"),
        )
        for n in ("first", "second")
    ]
    offered = flights[0].union(flights[1]).where("at IS NOT NULL").groupBy(*route, "at").agg(F.min("code").alias("code"))
    missed = trips.where(F.col("secondSegmentDepartureTimeRaw") < F.col("firstSegmentArrivalTimeRaw")).select(
        "id", "legId", F.col("firstSegmentArrivalAirportCode").alias(route[0]), F.col("secondSegmentArrivalAirportCode").alias(route[1]),
        F.col("firstSegmentArrivalTimeRaw").alias("arrival"), F.col("secondSegmentDepartureTimeRaw").alias("missed_departure"),
    )
    arrivals = missed.select(*route, F.col("arrival").alias("at")).distinct()
    line = offered.withColumn("flight", F.struct("at", "code")).drop("code").unionByName(arrivals, allowMissingColumns=True)
    # From the latest back, so that each row sees the flights at or after its instant.
    later = Window.partitionBy(*route).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = line.withColumn("next", F.min("flight").over(later)).where("flight IS NULL AND next IS NOT NULL")
    found = missed.join(following.select(*route, F.col("at").alias("arrival"), "next"), [*route, "arrival"], "left")
    return found.select(
        "id", "legId", *route, "arrival", "missed_departure", F.col("next.at").alias("new_departure"),
        F.col("next.code").alias("new_airline_code"), minutes_between("arrival", "next.at").alias("wait_minutes"),
    )


def trip_offer_reconciliation(trips: DataFrame, clean: DataFrame) -> DataFrame:
    """Per leg: its trips, its connecting offers, and whether both describe the same flight.

    Some trip and some offer differ exactly if their values taken together are not all the same,
    so the least and greatest value on each side decide; no trip is paired with an offer. Missing
    values differ from nothing.
    """
    compared = {
        "startingAirport": "firstSegmentDepartureAirportCode", "destinationAirport": "secondSegmentArrivalAirportCode", "flightDate": "departureDay",
    }
    ends = lambda side, columns: [f(c).alias(f"{side}_{n}_{f.__name__}") for n, c in columns.items() for f in (F.min, F.max)]
    flown = trips.where("legId IS NOT NULL").groupBy("legId").agg(F.count(F.lit(1)).alias("trips"), *ends("t", compared))
    sold = clean.where(~F.col("isNonStop")).groupBy("legId").agg(F.count(F.lit(1)).alias("offers"), *ends("o", {c: c for c in compared}))
    differ = F.lit(False)
    for c in compared:
        lowest, highest = (f(F.col(f"t_{c}_{f2}"), F.col(f"o_{c}_{f2}")) for f, f2 in ((F.least, "min"), (F.greatest, "max")))
        known = F.col(f"t_{c}_min").isNotNull() & F.col(f"o_{c}_min").isNotNull()
        differ = differ | (known & (lowest != highest))
    status = (
        F.when(F.col("offers").isNull(), "trip_only").when(F.col("trips").isNull(), "offer_only").when(differ, "conflict").otherwise("match")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("trips", "offers")]
    return flown.join(sold, "legId", "full").select("legId", *counts, status.alias("status"))
