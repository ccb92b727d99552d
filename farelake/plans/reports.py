"""The ten route and airport fare reports over the cleaned itineraries.

Each report takes the cleaned table and returns a DataFrame; nothing here reads or writes.
Money is summed exactly as DECIMAL and output as DOUBLE. Reports that need a per-group
value on every row aggregate first and join the small per-group table back, and running
totals are computed on aggregated rows, so no task ever holds all rows of a busy airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import month_of, round_money
from farelake.operators.aggregates import exact_mean, percent_where
from farelake.operators.joins import attach, materialize
from farelake.operators.windows import rank_desc, row_rank_by_group_value, running_total, running_total_over_groups
from farelake.schemas import ROUTE

ROUTE_KEYS = list(ROUTE)

# Width in dollars of the fare bands that split one origin-day into blocks for running totals.
FARE_BAND_WIDTH = 25
# Rows of one origin, day and fare beyond which they are split further.
POPULAR_FARE_ROWS = 500_000


def route_avg_base_fare(clean: DataFrame) -> DataFrame:
    """Mean base fare of each directed route."""
    return clean.groupBy(*ROUTE_KEYS).agg(exact_mean("baseFare").alias("avgBaseFare"))


def route_duration_stats(clean: DataFrame) -> DataFrame:
    """Shortest, longest and mean travel minutes of each directed route."""
    return clean.groupBy(*ROUTE_KEYS).agg(
        F.min("travelDuration").cast("int").alias("minTravelDuration"),
        F.max("travelDuration").cast("int").alias("maxTravelDuration"),
        F.avg("travelDuration").cast("double").alias("avgTravelDuration"),
    )


def fare_vs_route_avg(clean: DataFrame) -> DataFrame:
    """Each itinerary's total fare minus the mean total fare of its route (itself included)."""
    stats = clean.groupBy(*ROUTE_KEYS).agg(exact_mean("totalFare").alias("__route_mean"))
    rows = attach(clean.select("legId", *ROUTE_KEYS, "totalFare"), stats, ROUTE_KEYS)
    fare = F.col("totalFare").cast("double")
    return rows.select(
        "legId",
        *ROUTE_KEYS,
        fare.alias("totalFare"),
        (fare - F.col("__route_mean")).alias("fareDifference"),
    )


def route_daily_cumulative_income(clean: DataFrame) -> DataFrame:
    """Fare total per route and flight day, with a running total over the route's days.

    Both are rounded half-up to cents: the day total first, then the running sum of the
    rounded day totals.
    """
    daily = clean.groupBy(*ROUTE_KEYS, "flightDate").agg(round_money(F.sum("totalFare")).alias("totalIncome"))
    running = running_total_over_groups(daily, ROUTE_KEYS, ["flightDate"], "totalIncome", "cumTotalFare")
    return running.select(
        *ROUTE_KEYS,
        "flightDate",
        F.col("totalIncome").cast("double"),
        round_money("cumTotalFare").cast("double").alias("cumTotalFare"),
    )


def airport_non_stop_rank(clean: DataFrame) -> DataFrame:
    """Percent of non-stop itineraries per origin, ranked highest first; ties share a rank."""
    shares = clean.groupBy("startingAirport").agg(percent_where(F.col("isNonStop")).alias("nonStopPercentage"))
    return rank_desc(shares, "nonStopPercentage", "airportRank").select(
        "startingAirport", "nonStopPercentage", "airportRank"
    )


def route_distance_bounds(clean: DataFrame) -> DataFrame:
    """Each itinerary's miles beside the shortest and longest miles of its route."""
    stats = clean.groupBy(*ROUTE_KEYS).agg(
        F.min("totalTravelDistance").alias("minTravelDistance"),
        F.max("totalTravelDistance").alias("maxTravelDistance"),
    )
    rows = attach(clean.select(*ROUTE_KEYS, "totalTravelDistance"), stats, ROUTE_KEYS)
    return rows.select(
        *ROUTE_KEYS,
        F.col("totalTravelDistance").cast("int"),
        F.col("minTravelDistance").cast("int"),
        F.col("maxTravelDistance").cast("int"),
    )


def monthly_route_max_fare_rank(clean: DataFrame) -> DataFrame:
    """Highest fare per route and month; the routes of each month numbered from dearest down.

    Ties go to the smaller origin, then the smaller destination. The window runs over the
    aggregated (route, month) rows only.
    """
    monthly = clean.groupBy(*ROUTE_KEYS, month_of("flightDate").alias("month")).agg(
        F.max("totalFare").alias("__max")
    )
    w = Window.partitionBy("month").orderBy(F.col("__max").desc(), *[F.col(k).asc() for k in ROUTE_KEYS])
    return monthly.select(
        *ROUTE_KEYS,
        "month",
        F.col("__max").cast("double").alias("maxTotalFare"),
        F.row_number().over(w).cast("int").alias("fareRank"),
    )


def popular_fares(rows: DataFrame, least: int) -> DataFrame:
    """(startingAirport, flightDate, __popular): the fares that over ``least`` rows of an origin's day share."""
    fares = rows.groupBy("startingAirport", "flightDate", "totalFare").count().where(F.col("count") > least)
    return fares.groupBy("startingAirport", "flightDate").agg(F.collect_list("totalFare").alias("__popular"))


def airport_running_income(
    clean: DataFrame, fare_band_width: int = FARE_BAND_WIDTH, popular_rows: int = POPULAR_FARE_ROWS
) -> DataFrame:
    """Row-level running fare total per origin over (flightDate, totalFare, legId).

    Rows equal on all three share one total; the total never resets by month. The sum is
    split into blocks of one flight day and one fare band, so a busy origin is spread over
    many tasks; each block adds the exact total of the origin's earlier blocks. A fare that over
    ``popular_rows`` rows of a day share has blocks of its own, by the start of the leg id. Cleaned
    rows have no NULL keys, so the block totals join back on plain equality.
    """
    rows = clean.select("legId", "startingAirport", "flightDate", "totalFare")
    blocks = {"__day": F.col("flightDate"), "__band": F.floor(F.col("totalFare") / F.lit(fare_band_width)).cast("long")}
    popular = materialize(popular_fares(rows, popular_rows))
    if not popular.isEmpty():
        rows = attach(rows, popular, ["startingAirport", "flightDate"], how="left", null_safe=False)
        fares = F.coalesce("__popular", F.array().cast("array<decimal(12,2)>"))
        is_popular = F.array_contains(fares, F.col("totalFare"))
        # Even numbers lie between the popular fares, odd ones are the popular fares.
        blocks["__step"] = 2 * F.size(F.filter(fares, lambda f: f < F.col("totalFare"))) + is_popular.cast("int")
        blocks["__legs"] = F.when(is_popular, F.substring("legId", 1, 2)).otherwise("")
    running = running_total(
        rows,
        keys=["startingAirport"],
        order=["flightDate", "totalFare", "legId"],
        value="totalFare",
        out="__cum",
        blocks=blocks,
        null_keys=False,
    )
    return running.select(
        "legId",
        "startingAirport",
        month_of("flightDate").alias("month"),
        F.col("totalFare").cast("double"),
        F.col("__cum").cast("double").alias("cumulative_income"),
    )


def airport_monthly_cumulative_income(clean: DataFrame) -> DataFrame:
    """Fare total per origin and flight month, with a running total over the origin's months.

    The month total is rounded half-up to cents, then the running sum of those, rounded
    again. Months without rows are absent; there is no yearly reset.
    """
    monthly = clean.groupBy("startingAirport", month_of("flightDate").alias("month")).agg(
        round_money(F.sum("totalFare")).alias("total_income")
    )
    running = running_total_over_groups(monthly, ["startingAirport"], ["month"], "total_income", "__cum")
    return running.select(
        "startingAirport",
        "month",
        F.col("total_income").cast("double"),
        round_money("__cum").cast("double").alias("cumulative_income"),
    )


def airport_avg_fare_rank(clean: DataFrame) -> DataFrame:
    """Each itinerary with its origin's mean fare and the rank of that mean over all rows.

    The rank is 1 + the number of rows whose origin mean is strictly lower, cheapest first.
    It is computed on one row per origin weighted by its row count, then joined back.
    """
    origins = clean.groupBy("startingAirport").agg(
        exact_mean("totalFare").alias("cumAvgTotalFare"), F.count(F.lit(1)).alias("__rows")
    )
    ranked = row_rank_by_group_value(origins, "cumAvgTotalFare", "__rows", "airportRank").drop("__rows")
    rows = attach(clean.select("startingAirport"), ranked, ["startingAirport"])
    return rows.select("startingAirport", "cumAvgTotalFare", "airportRank")


# The ten reports in the order the nightly run builds them.
REPORTS = {
    "route_avg_base_fare": route_avg_base_fare,
    "route_duration_stats": route_duration_stats,
    "fare_vs_route_avg": fare_vs_route_avg,
    "route_daily_cumulative_income": route_daily_cumulative_income,
    "airport_non_stop_rank": airport_non_stop_rank,
    "route_distance_bounds": route_distance_bounds,
    "monthly_route_max_fare_rank": monthly_route_max_fare_rank,
    "airport_running_income": airport_running_income,
    "airport_monthly_cumulative_income": airport_monthly_cumulative_income,
    "airport_avg_fare_rank": airport_avg_fare_rank,
}
