"""Reference SQL (DuckDB dialect) stating what the analytic reports return.

Each body reads ``c`` (the cleaned itineraries) or ``cs`` (cleaned rows with a valid
search date); :func:`analytics_sql` binds both over the raw ``itineraries`` table.
"""

from __future__ import annotations

from farelake.plans.reference_sql import clean_itineraries_sql

ROUTE_FARE_PERCENTILES = """
SELECT startingAirport, destinationAirport, count(*) AS itineraries,
  quantile_cont(CAST(totalFare AS DOUBLE), 0.5) AS p50_total_fare,
  quantile_cont(CAST(totalFare AS DOUBLE), 0.9) AS p90_total_fare
FROM c GROUP BY 1, 2
"""

ROUTE_DISTINCT_LEGS = """
SELECT startingAirport, destinationAirport, count(DISTINCT legId) AS distinct_legs, count(*) AS itineraries
FROM c GROUP BY 1, 2
"""

FARE_BY_DAYS_AHEAD = """
SELECT CAST(flightDate - searchDate AS INTEGER) AS days_ahead, isNonStop,
  CAST(sum(totalFare) AS DOUBLE) / count(*) AS avg_total_fare, count(*) AS itineraries
FROM cs GROUP BY 1, 2
"""

CHEAPEST_ITINERARY_PER_ROUTE_DAY = """
SELECT startingAirport, destinationAirport, flightDate,
  arg_min(legId, (totalFare, legId)) AS legId, CAST(min(totalFare) AS DOUBLE) AS totalFare, count(*) AS offers
FROM c GROUP BY 1, 2, 3
"""

TOP_ROUTES_BY_INCOME = """
SELECT CAST(row_number() OVER (ORDER BY income DESC, startingAirport, destinationAirport) AS INTEGER) AS position,
  startingAirport, destinationAirport, CAST(income AS DOUBLE) AS total_income, itineraries
FROM (SELECT startingAirport, destinationAirport, sum(totalFare) AS income, count(*) AS itineraries FROM c GROUP BY 1, 2)
QUALIFY position <= 10
"""

LEG_FARE_CHANGES = """
SELECT legId, searchDate, CAST(m AS DOUBLE) AS min_total_fare,
  CAST(lag(m) OVER w AS DOUBLE) AS previous_min_total_fare, CAST(m - lag(m) OVER w AS DOUBLE) AS fare_change
FROM (SELECT legId, searchDate, min(totalFare) AS m FROM cs GROUP BY 1, 2)
WINDOW w AS (PARTITION BY legId ORDER BY searchDate)
"""

NONSTOP_FARE_PREMIUM = """
SELECT startingAirport, destinationAirport,
  count(*) FILTER (WHERE isNonStop) AS nonstop_rows, count(*) FILTER (WHERE NOT isNonStop) AS connecting_rows,
  CAST(sum(totalFare) FILTER (WHERE isNonStop) AS DOUBLE) / count(*) FILTER (WHERE isNonStop) AS avg_nonstop_fare,
  CAST(sum(totalFare) FILTER (WHERE NOT isNonStop) AS DOUBLE) / count(*) FILTER (WHERE NOT isNonStop)
    AS avg_connecting_fare,
  CAST(sum(totalFare) FILTER (WHERE isNonStop) AS DOUBLE) / count(*) FILTER (WHERE isNonStop)
    - CAST(sum(totalFare) FILTER (WHERE NOT isNonStop) AS DOUBLE) / count(*) FILTER (WHERE NOT isNonStop) AS premium
FROM c GROUP BY 1, 2
"""

FARE_OUTLIERS_BY_ROUTE = """
SELECT id, legId, startingAirport, destinationAirport, totalFare, route_mean,
  sqrt(CAST(n * q - s * s AS DOUBLE)) / n / 100 AS route_stddev,
  CAST(n * x - s AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE)) AS z_score
FROM (
  SELECT id, legId, startingAirport, destinationAirport, CAST(totalFare AS DOUBLE) AS totalFare,
    CAST(sum(totalFare) OVER w AS DOUBLE) / count(*) OVER w AS route_mean,
    CAST(totalFare * 100 AS HUGEINT) AS x, CAST(count(*) OVER w AS HUGEINT) AS n,
    CAST(sum(CAST(totalFare * 100 AS BIGINT)) OVER w AS HUGEINT) AS s,
    CAST(sum(CAST(totalFare * 100 AS BIGINT) * CAST(totalFare * 100 AS BIGINT)) OVER w AS HUGEINT) AS q
  FROM c WINDOW w AS (PARTITION BY startingAirport, destinationAirport)) t
WHERE (n * x - s) * (n * x - s) > 9 * (n * q - s * s) AND n * q > s * s
"""

ROUTE_MONTHLY_ROLLUP = """
SELECT 0 AS level, startingAirport, destinationAirport, strftime(flightDate, '%Y-%m') AS month,
  CAST(sum(totalFare) AS DOUBLE) AS income, count(*) AS itineraries FROM c GROUP BY 2, 3, 4
UNION ALL
SELECT 1, startingAirport, NULL, strftime(flightDate, '%Y-%m'), CAST(sum(totalFare) AS DOUBLE), count(*)
FROM c GROUP BY 2, 4
UNION ALL
SELECT 2, startingAirport, NULL, NULL, CAST(sum(totalFare) AS DOUBLE), count(*) FROM c GROUP BY 2
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(totalFare) AS DOUBLE), count(*) FROM c
"""

WEEKDAY_FARE_PROFILE = """
SELECT startingAirport, CAST(isodow(flightDate) AS INTEGER) AS weekday,
  CAST(sum(totalFare) AS DOUBLE) / count(*) AS avg_total_fare, count(*) AS itineraries
FROM c GROUP BY 1, 2
"""

FARE_PER_MILE_BY_ROUTE = """
SELECT startingAirport, destinationAirport,
  CAST(sum(totalFare) FILTER (WHERE totalTravelDistance > 0) AS DOUBLE) AS total_income,
  CAST(sum(totalTravelDistance) FILTER (WHERE totalTravelDistance > 0) AS BIGINT) AS total_miles,
  CAST(sum(totalFare) FILTER (WHERE totalTravelDistance > 0) AS DOUBLE)
    / sum(totalTravelDistance) FILTER (WHERE totalTravelDistance > 0) AS fare_per_mile
FROM c GROUP BY 1, 2
"""

FARE_BY_SEATS_REMAINING = """
SELECT seatsRemaining, isNonStop, CAST(sum(totalFare) AS DOUBLE) / count(*) AS avg_total_fare, count(*) AS itineraries
FROM c GROUP BY 1, 2
"""

ROUTE_FARE_HISTOGRAM = """
SELECT startingAirport, destinationAirport, CAST(50 * floor(totalFare / 50) AS INTEGER) AS bucket_low,
  count(*) AS itineraries
FROM c GROUP BY 1, 2, 3
"""

MONTHLY_ROUTE_FARE_TREND = """
SELECT a.startingAirport, a.destinationAirport, strftime(a.mon, '%Y-%m') AS month, a.avg_total_fare,
  b.avg_total_fare AS previous_month_avg,
  100.0 * (a.avg_total_fare - b.avg_total_fare) / nullif(b.avg_total_fare, 0) AS pct_change
FROM (SELECT startingAirport, destinationAirport, date_trunc('month', flightDate) AS mon,
             CAST(sum(totalFare) AS DOUBLE) / count(*) AS avg_total_fare FROM c GROUP BY 1, 2, 3) a
LEFT JOIN (SELECT startingAirport, destinationAirport, date_trunc('month', flightDate) AS mon,
             CAST(sum(totalFare) AS DOUBLE) / count(*) AS avg_total_fare FROM c GROUP BY 1, 2, 3) b ON a.startingAirport = b.startingAirport AND a.destinationAirport = b.destinationAirport
  AND b.mon = a.mon - INTERVAL 1 MONTH
"""

AIRPORT_DESTINATION_COUNTS = """
SELECT startingAirport, count(DISTINCT destinationAirport) AS distinct_destinations, count(*) AS itineraries
FROM c GROUP BY 1
"""

ANALYTICS_BODIES = {
    "route_fare_percentiles": ROUTE_FARE_PERCENTILES,
    "route_distinct_legs": ROUTE_DISTINCT_LEGS,
    "fare_by_days_ahead": FARE_BY_DAYS_AHEAD,
    "cheapest_itinerary_per_route_day": CHEAPEST_ITINERARY_PER_ROUTE_DAY,
    "top_routes_by_income": TOP_ROUTES_BY_INCOME,
    "leg_fare_changes": LEG_FARE_CHANGES,
    "nonstop_fare_premium": NONSTOP_FARE_PREMIUM,
    "fare_outliers_by_route": FARE_OUTLIERS_BY_ROUTE,
    "route_monthly_rollup": ROUTE_MONTHLY_ROLLUP,
    "weekday_fare_profile": WEEKDAY_FARE_PROFILE,
    "fare_per_mile_by_route": FARE_PER_MILE_BY_ROUTE,
    "fare_by_seats_remaining": FARE_BY_SEATS_REMAINING,
    "route_fare_histogram": ROUTE_FARE_HISTOGRAM,
    "monthly_route_fare_trend": MONTHLY_ROUTE_FARE_TREND,
    "airport_destination_counts": AIRPORT_DESTINATION_COUNTS,
}


def clean_with_search_date_sql() -> str:
    """SELECT for cleaned rows whose raw searchDate is a yyyy-MM-dd date, with it typed."""
    base = clean_itineraries_sql().replace(
        "    startingAirport,\n    destinationAirport,\n    CASE WHEN regexp_full_match(trim(travelDuration)",
        "    CASE WHEN regexp_full_match(trim(searchDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}')\n"
        "         THEN TRY_CAST(trim(searchDate) AS DATE) END AS searchDate,\n"
        "    startingAirport,\n    destinationAirport,\n    CASE WHEN regexp_full_match(trim(travelDuration)",
        1,
    )
    return base.replace("WHERE id IS NOT NULL", "WHERE searchDate IS NOT NULL AND id IS NOT NULL")


def analytics_sql() -> dict[str, str]:
    """Every analytic reference statement by job name."""
    prefix = f"WITH c AS ({clean_itineraries_sql()}),\ncs AS ({clean_with_search_date_sql()})\n"
    return {name: prefix + body for name, body in ANALYTICS_BODIES.items()}
