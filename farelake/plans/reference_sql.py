"""Reference SQL (DuckDB dialect) stating what the cleaning and report jobs return.

Written independently of the Spark code, in the plain window form, so tests can check
the aggregate-and-join rewrites against it. Each statement reads the ``itineraries`` table.
"""

from __future__ import annotations

# The raw itineraries typed by the cleaning rules, before any row is dropped.
TYPED_ITINERARIES = r"""
  SELECT
    id,
    legId,
    CASE WHEN regexp_full_match(trim(flightDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(flightDate) AS DATE) END AS flightDate,
    startingAirport,
    destinationAirport,
    CASE WHEN regexp_full_match(trim(travelDuration), '{DURATION}')
              AND regexp_matches(trim(travelDuration), '[0-9]')
         THEN TRY_CAST(
                coalesce(TRY_CAST(nullif(regexp_extract(trim(travelDuration), '^P([0-9]+)D', 1), '') AS DECIMAL(38,0)), 0) * 1440
              + coalesce(TRY_CAST(nullif(regexp_extract(trim(travelDuration), 'T([0-9]+)H', 1), '') AS DECIMAL(38,0)), 0) * 60
              + coalesce(TRY_CAST(nullif(regexp_extract(trim(travelDuration), '([0-9]+)M$', 1), '') AS DECIMAL(38,0)), 0)
              AS INTEGER) END AS travelDuration,
    TRY_CAST(trunc(TRY_CAST(trim(elapsedDays) AS DECIMAL(38,18))) AS INTEGER) AS elapsedDays,
    CASE lower(trim(isNonStop)) WHEN 'true' THEN true WHEN 'false' THEN false END AS isNonStop,
    TRY_CAST(round(TRY_CAST(trim(baseFare) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS baseFare,
    TRY_CAST(round(TRY_CAST(trim(totalFare) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS totalFare,
    TRY_CAST(trunc(TRY_CAST(trim(seatsRemaining) AS DECIMAL(38,18))) AS INTEGER) AS seatsRemaining,
    TRY_CAST(trunc(TRY_CAST(trim(totalTravelDistance) AS DECIMAL(38,18))) AS INTEGER) AS totalTravelDistance
  FROM itineraries
"""

# The cleaned itineraries from the raw text table.
CLEAN_ITINERARIES = r"""
SELECT * FROM ({TYPED}) t
WHERE id IS NOT NULL AND legId IS NOT NULL AND flightDate IS NOT NULL
  AND startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND travelDuration IS NOT NULL
  AND elapsedDays IS NOT NULL AND isNonStop IS NOT NULL AND baseFare IS NOT NULL
  AND totalFare IS NOT NULL AND seatsRemaining IS NOT NULL AND totalTravelDistance IS NOT NULL
"""

# Duration forms accepted by the default and the strict cleaning.
DURATION_ANY = "P(?:[0-9]+D)?(?:T(?:[0-9]+H)?(?:[0-9]+M)?)?"
DURATION_BOTH = "P(?:[0-9]+D)?T[0-9]+H[0-9]+M"

ROUTE_AVG_BASE_FARE = """
SELECT startingAirport, destinationAirport, CAST(sum(baseFare) AS DOUBLE) / count(*) AS avgBaseFare
FROM c GROUP BY startingAirport, destinationAirport
"""

ROUTE_DURATION_STATS = """
SELECT DISTINCT startingAirport, destinationAirport,
  min(travelDuration) OVER w AS minTravelDuration,
  max(travelDuration) OVER w AS maxTravelDuration,
  avg(CAST(travelDuration AS DOUBLE)) OVER w AS avgTravelDuration
FROM c WINDOW w AS (PARTITION BY startingAirport, destinationAirport)
"""

FARE_VS_ROUTE_AVG = """
SELECT legId, startingAirport, destinationAirport, CAST(totalFare AS DOUBLE) AS totalFare,
  CAST(totalFare AS DOUBLE) - CAST(sum(totalFare) OVER w AS DOUBLE) / count(*) OVER w AS fareDifference
FROM c WINDOW w AS (PARTITION BY startingAirport, destinationAirport)
"""

ROUTE_DAILY_CUMULATIVE_INCOME = """
SELECT startingAirport, destinationAirport, flightDate, CAST(totalIncome AS DOUBLE) AS totalIncome,
  CAST(round(sum(totalIncome) OVER (PARTITION BY startingAirport, destinationAirport ORDER BY flightDate), 2) AS DOUBLE)
    AS cumTotalFare
FROM (SELECT startingAirport, destinationAirport, flightDate, round(sum(totalFare), 2) AS totalIncome
      FROM c GROUP BY 1, 2, 3) d
"""

AIRPORT_NON_STOP_RANK = """
SELECT startingAirport, nonStopPercentage,
  CAST(rank() OVER (ORDER BY nonStopPercentage DESC) AS INTEGER) AS airportRank
FROM (SELECT startingAirport,
             100.0 * count(*) FILTER (WHERE isNonStop) / count(*) AS nonStopPercentage
      FROM c GROUP BY startingAirport) s
"""

ROUTE_DISTANCE_BOUNDS = """
SELECT startingAirport, destinationAirport, totalTravelDistance,
  min(totalTravelDistance) OVER w AS minTravelDistance,
  max(totalTravelDistance) OVER w AS maxTravelDistance
FROM c WINDOW w AS (PARTITION BY startingAirport, destinationAirport)
"""

MONTHLY_ROUTE_MAX_FARE_RANK = """
SELECT startingAirport, destinationAirport, month, CAST(m AS DOUBLE) AS maxTotalFare,
  CAST(row_number() OVER (PARTITION BY month ORDER BY m DESC, startingAirport, destinationAirport) AS INTEGER)
    AS fareRank
FROM (SELECT startingAirport, destinationAirport, strftime(flightDate, '%Y-%m') AS month, max(totalFare) AS m
      FROM c GROUP BY 1, 2, 3) g
"""

AIRPORT_RUNNING_INCOME = """
SELECT legId, startingAirport, strftime(flightDate, '%Y-%m') AS month, CAST(totalFare AS DOUBLE) AS totalFare,
  CAST(sum(totalFare) OVER (PARTITION BY startingAirport ORDER BY flightDate, totalFare, legId) AS DOUBLE)
    AS cumulative_income
FROM c
"""

AIRPORT_MONTHLY_CUMULATIVE_INCOME = """
SELECT startingAirport, month, CAST(total_income AS DOUBLE) AS total_income,
  CAST(round(sum(total_income) OVER (PARTITION BY startingAirport ORDER BY month), 2) AS DOUBLE) AS cumulative_income
FROM (SELECT startingAirport, strftime(flightDate, '%Y-%m') AS month, round(sum(totalFare), 2) AS total_income
      FROM c GROUP BY 1, 2) m
"""

AIRPORT_AVG_FARE_RANK = """
SELECT startingAirport, cumAvgTotalFare, CAST(rank() OVER (ORDER BY cumAvgTotalFare) AS INTEGER) AS airportRank
FROM (SELECT startingAirport,
             CAST(sum(totalFare) OVER (PARTITION BY startingAirport) AS DOUBLE)
               / count(*) OVER (PARTITION BY startingAirport) AS cumAvgTotalFare
      FROM c) r
"""

REPORT_BODIES = {
    "route_avg_base_fare": ROUTE_AVG_BASE_FARE,
    "route_duration_stats": ROUTE_DURATION_STATS,
    "fare_vs_route_avg": FARE_VS_ROUTE_AVG,
    "route_daily_cumulative_income": ROUTE_DAILY_CUMULATIVE_INCOME,
    "airport_non_stop_rank": AIRPORT_NON_STOP_RANK,
    "route_distance_bounds": ROUTE_DISTANCE_BOUNDS,
    "monthly_route_max_fare_rank": MONTHLY_ROUTE_MAX_FARE_RANK,
    "airport_running_income": AIRPORT_RUNNING_INCOME,
    "airport_monthly_cumulative_income": AIRPORT_MONTHLY_CUMULATIVE_INCOME,
    "airport_avg_fare_rank": AIRPORT_AVG_FARE_RANK,
}


def typed_itineraries_sql(strict: bool = False, keep_raw: bool = False) -> str:
    """SELECT for the typed raw itineraries; ``strict`` requires hours and minutes.

    ``keep_raw`` adds every raw column again, prefixed ``raw_``, from the same row.
    """
    sql = TYPED_ITINERARIES.replace("{DURATION}", DURATION_BOTH if strict else DURATION_ANY)
    if keep_raw:
        raw = ", ".join(f"itineraries.{c} AS raw_{c}" for c in RAW_COLUMNS)
        sql = sql.replace("\n  FROM itineraries", f",\n    {raw}\n  FROM itineraries")
    return sql


def clean_itineraries_sql(strict: bool = False) -> str:
    """SELECT for the cleaned itineraries; ``strict`` requires hours and minutes."""
    return CLEAN_ITINERARIES.replace("{TYPED}", typed_itineraries_sql(strict))


RAW_COLUMNS = (
    "id", "legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "travelDuration",
    "elapsedDays", "isNonStop", "baseFare", "totalFare", "seatsRemaining", "totalTravelDistance",
    "segmentsDepartureTimeEpochSeconds", "segmentsArrivalTimeEpochSeconds",
)
TYPED_COLUMNS = (
    "id", "legId", "flightDate", "startingAirport", "destinationAirport", "travelDuration", "elapsedDays",
    "isNonStop", "baseFare", "totalFare", "seatsRemaining", "totalTravelDistance",
)

INGEST_RAW_ITINERARIES = "SELECT * FROM itineraries"

DEDUPE_RAW_ITINERARIES = f"""
SELECT {", ".join(RAW_COLUMNS)}, count(*) AS copies FROM itineraries GROUP BY ALL
"""


def quarantine_sql() -> str:
    reasons = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in TYPED_COLUMNS)
    return f"""
SELECT id, legId, reasons FROM (SELECT id, legId, concat_ws(',', {reasons}) AS reasons FROM ({typed_itineraries_sql()}) t) q
WHERE reasons <> ''
"""


def travel_duration_catalog_sql() -> str:
    return f"""
SELECT raw_travelDuration AS travelDuration, travelDuration AS minutes, count(*) AS rows
FROM ({typed_itineraries_sql(keep_raw=True)}) t GROUP BY 1, 2
"""


def quality_profile_sql() -> str:
    parts = []
    for c in RAW_COLUMNS:
        r = f"raw_{c}"
        missing = f"({r} IS NULL OR trim({r}) = '')"
        if c in ("id", "legId", "startingAirport", "destinationAirport"):
            invalid = "false"
        elif c == "searchDate":
            invalid = f"NOT regexp_full_match(trim({r}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(trim({r}) AS DATE) IS NULL"
        elif c.startswith("segments"):
            invalid = f"NOT regexp_full_match(trim({r}), '[0-9]+([|][|][0-9]+)*')"
        else:
            invalid = f"{c} IS NULL"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {missing}) AS null_count, "
            f"count(*) FILTER (WHERE NOT {missing} AND ({invalid})) AS invalid_count, "
            f"count(DISTINCT {r}) AS distinct_count FROM w"
        )
    return f"WITH w AS ({typed_itineraries_sql(keep_raw=True)})\n" + "\nUNION ALL\n".join(parts)


CLEAN_ZONE_BY_MONTH = "SELECT *, strftime(flightDate, '%Y-%m') AS month FROM c"

LEG_LATEST_FARE_UPSERT = """
SELECT legId, searchDate, flightDate, startingAirport, destinationAirport, CAST(totalFare AS DOUBLE) AS totalFare,
  seatsRemaining, id
FROM (SELECT *, row_number() OVER (PARTITION BY legId ORDER BY searchDate DESC, totalFare, id, flightDate,
                                   startingAirport, destinationAirport, seatsRemaining) AS rn FROM cs) t
WHERE rn = 1
"""

HEAVY_HITTER_ROUTES = """
SELECT startingAirport, destinationAirport, count(*) AS approx_rows FROM c GROUP BY 1, 2
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
"""


def over_clean(body: str) -> str:
    """A statement over the cleaned itineraries, bound as ``c``."""
    return f"WITH c AS ({clean_itineraries_sql()})\n{body}"


def nightly_counts_sql() -> str:
    counts = ["SELECT 'ingest_raw_itineraries' AS target, count(*) AS rows_written FROM itineraries",
              "SELECT 'clean_itineraries', count(*) FROM c"]
    counts += [f"SELECT '{name}', count(*) FROM ({body}) r" for name, body in REPORT_BODIES.items()]
    return over_clean("\nUNION ALL\n".join(counts))


def search_date_clean_sql() -> str:
    """SELECT for cleaned rows whose searchDate is a yyyy-MM-dd date, with it typed."""
    cols = ", ".join(TYPED_COLUMNS)
    return f"""
SELECT {cols}, searchDate FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(raw_searchDate), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN TRY_CAST(trim(raw_searchDate) AS DATE) END AS searchDate
  FROM ({typed_itineraries_sql(keep_raw=True)}) x) c
WHERE searchDate IS NOT NULL AND {" AND ".join(f"{k} IS NOT NULL" for k in TYPED_COLUMNS)}
"""


def reference_sql() -> dict[str, str]:
    """Every reference statement by job name."""
    out = {
        "clean_itineraries": clean_itineraries_sql(),
        "clean_itineraries_strict": clean_itineraries_sql(strict=True),
        "ingest_raw_itineraries": INGEST_RAW_ITINERARIES,
        "dedupe_raw_itineraries": DEDUPE_RAW_ITINERARIES,
        "quarantine_bad_itineraries": quarantine_sql(),
        "travel_duration_catalog": travel_duration_catalog_sql(),
        "itinerary_quality_profile": quality_profile_sql(),
        "clean_zone_by_month": over_clean(CLEAN_ZONE_BY_MONTH),
        "export_report_to_database": over_clean(AIRPORT_MONTHLY_CUMULATIVE_INCOME),
        "nightly_report_run": nightly_counts_sql(),
        "heavy_hitter_routes_approx": over_clean(HEAVY_HITTER_ROUTES),
        "leg_latest_fare_upsert": f"WITH cs AS ({search_date_clean_sql()})\n{LEG_LATEST_FARE_UPSERT}",
    }
    out.update({name: over_clean(body) for name, body in REPORT_BODIES.items()})
    return out
