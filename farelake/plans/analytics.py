"""Further fare analytics over the cleaned itineraries: distributions, trends and rankings.

All are grouped aggregates with partial aggregation before the shuffle; windows only
ever run over aggregated rows, and per-row results join a small per-group table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import month_of
from farelake.operators.aggregates import exact_mean
from farelake.operators.joins import attach
from farelake.schemas import ROUTE

ROUTE_KEYS = list(ROUTE)


def _fare() -> F.Column:
    return F.col("totalFare").cast("double")


def route_fare_percentiles(clean: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of total fare per route, linearly interpolated.

    Spark's exact ``percentile`` keeps one count per distinct fare, so its state is bounded
    by the number of distinct cent values of a route, not by its row count.
    """
    agg = clean.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("itineraries"),
        F.percentile(_fare(), [0.5, 0.9]).alias("__p"),
    )
    return agg.select(
        *ROUTE_KEYS,
        F.col("itineraries").cast("bigint"),
        F.col("__p")[0].alias("p50_total_fare"),
        F.col("__p")[1].alias("p90_total_fare"),
    )


def route_distinct_legs(clean: DataFrame) -> DataFrame:
    """Exact number of distinct legs and of itinerary rows per route."""
    return clean.groupBy(*ROUTE_KEYS).agg(
        F.count_distinct("legId").cast("bigint").alias("distinct_legs"),
        F.count(F.lit(1)).cast("bigint").alias("itineraries"),
    )


def fare_by_days_ahead(clean_with_search: DataFrame) -> DataFrame:
    """Mean total fare by days between search and flight, non-stop and connecting apart."""
    days = F.datediff("flightDate", "searchDate").cast("int").alias("days_ahead")
    return clean_with_search.groupBy(days, "isNonStop").agg(
        exact_mean("totalFare").alias("avg_total_fare"),
        F.count(F.lit(1)).cast("bigint").alias("itineraries"),
    )


def cheapest_itinerary_per_route_day(clean: DataFrame) -> DataFrame:
    """Cheapest offer per route and flight day (smallest legId among equal fares), with the offer count."""
    agg = clean.groupBy(*ROUTE_KEYS, "flightDate").agg(
        F.min(F.struct("totalFare", "legId")).alias("__best"),
        F.count(F.lit(1)).alias("offers"),
    )
    return agg.select(
        *ROUTE_KEYS,
        "flightDate",
        F.col("__best.legId").alias("legId"),
        F.col("__best.totalFare").cast("double").alias("totalFare"),
        F.col("offers").cast("bigint"),
    )


def top_routes_by_income(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest fare income, numbered 1..k; ties by origin, destination.

    Spark evaluates order-then-limit as a per-task top-k followed by a merge of k rows each.
    """
    income = clean.groupBy(*ROUTE_KEYS).agg(
        F.sum("totalFare").alias("__income"), F.count(F.lit(1)).alias("itineraries")
    )
    order = [F.col("__income").desc(), *[F.col(c).asc() for c in ROUTE_KEYS]]
    top = income.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *ROUTE_KEYS,
        F.col("__income").cast("double").alias("total_income"),
        F.col("itineraries").cast("bigint"),
    )


def leg_fare_changes(clean_with_search: DataFrame) -> DataFrame:
    """Each leg's cheapest fare per search date and its change since the leg's previous search date."""
    daily = clean_with_search.groupBy("legId", "searchDate").agg(F.min("totalFare").alias("__min"))
    w = Window.partitionBy("legId").orderBy("searchDate")
    prev = F.lag("__min").over(w)
    return daily.select(
        "legId",
        "searchDate",
        F.col("__min").cast("double").alias("min_total_fare"),
        prev.cast("double").alias("previous_min_total_fare"),
        (F.col("__min") - prev).cast("double").alias("fare_change"),
    )


def nonstop_fare_premium(clean: DataFrame) -> DataFrame:
    """Mean fare of non-stop minus mean fare of connecting itineraries, per route."""
    ns = F.col("isNonStop")
    agg = clean.groupBy(*ROUTE_KEYS).agg(
        F.count_if(ns).alias("nonstop_rows"),
        F.count_if(~ns).alias("connecting_rows"),
        F.sum(F.when(ns, F.col("totalFare"))).alias("__ns_sum"),
        F.sum(F.when(~ns, F.col("totalFare"))).alias("__c_sum"),
    )
    avg_ns = F.col("__ns_sum").cast("double") / F.col("nonstop_rows")
    avg_c = F.col("__c_sum").cast("double") / F.col("connecting_rows")
    return agg.select(
        *ROUTE_KEYS,
        F.col("nonstop_rows").cast("bigint"),
        F.col("connecting_rows").cast("bigint"),
        avg_ns.alias("avg_nonstop_fare"),
        avg_c.alias("avg_connecting_fare"),
        (avg_ns - avg_c).alias("premium"),
    )


def fare_outliers_by_route(clean: DataFrame, threshold: int = 3) -> DataFrame:
    """Itineraries whose fare lies more than ``threshold`` population standard deviations from the route mean.

    Decided on whole cents: with n fares of sum s and sum of squares q, a fare x is an outlier
    if (n x - s)^2 > threshold^2 (n q - s^2). A fare exactly at the threshold never is.
    """
    whole = lambda c: c.cast("decimal(38,0)")
    cents = (F.col("totalFare") * 100).cast("bigint")
    stats = clean.groupBy(*ROUTE_KEYS).agg(
        exact_mean("totalFare").alias("route_mean"),
        whole(F.count("totalFare")).alias("__n"), whole(F.sum(whole(cents))).alias("__s"), whole(F.sum(whole(cents) * whole(cents))).alias("__q"),
    )
    spread = F.col("__n") * F.col("__q") - F.col("__s") * F.col("__s")
    stats = stats.withColumn("__v", whole(spread)).where("__v > 0")
    stats = stats.withColumn("route_stddev", F.sqrt(F.col("__v").cast("double")) / F.col("__n").cast("double") / 100)
    rows = attach(clean.select("id", "legId", *ROUTE_KEYS, "totalFare"), stats, ROUTE_KEYS)
    away = whole(F.col("__n") * cents - F.col("__s"))
    z = away.cast("double") / F.sqrt(F.col("__v").cast("double"))
    return rows.where(away * away > F.col("__v") * threshold**2).select(
        "id", "legId", *ROUTE_KEYS, _fare().alias("totalFare"), "route_mean", "route_stddev", z.alias("z_score")
    )


def route_monthly_rollup(clean: DataFrame) -> DataFrame:
    """Income and counts at route-month (0), origin-month (1), origin (2) and overall (3) levels.

    The rows are first reduced to the lowest level, so the ``rollup`` repeats only the few rows per
    route and month for each of the four levels.
    """
    monthly = clean.groupBy("startingAirport", month_of("flightDate").alias("month"), "destinationAirport").agg(
        F.sum("totalFare").alias("__income"), F.count(F.lit(1)).alias("itineraries")
    )
    rolled = monthly.rollup("startingAirport", "month", "destinationAirport").agg(
        F.sum("__income").alias("__income"), F.sum("itineraries").alias("itineraries"), F.grouping_id().alias("__gid")
    )
    level = (
        F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    )
    return rolled.select(
        level.cast("int").alias("level"),
        "startingAirport",
        "destinationAirport",
        "month",
        F.col("__income").cast("double").alias("income"),
        F.col("itineraries").cast("bigint"),
    )


def weekday_fare_profile(clean: DataFrame) -> DataFrame:
    """Mean total fare by origin and ISO weekday of the flight (1 = Monday ... 7 = Sunday)."""
    weekday = (F.weekday("flightDate") + 1).cast("int").alias("weekday")
    return clean.groupBy("startingAirport", weekday).agg(
        exact_mean("totalFare").alias("avg_total_fare"), F.count(F.lit(1)).cast("bigint").alias("itineraries")
    )


def fare_per_mile_by_route(clean: DataFrame) -> DataFrame:
    """Fare income per mile on each route, over rows with a positive distance."""
    flown = F.col("totalTravelDistance") > 0
    agg = clean.groupBy(*ROUTE_KEYS).agg(
        F.sum(F.when(flown, F.col("totalFare"))).alias("__income"),
        F.sum(F.when(flown, F.col("totalTravelDistance").cast("bigint"))).alias("total_miles"),
    )
    income = F.col("__income").cast("double")
    return agg.select(
        *ROUTE_KEYS,
        income.alias("total_income"),
        F.col("total_miles").cast("bigint"),
        (income / F.col("total_miles")).alias("fare_per_mile"),
    )


def fare_by_seats_remaining(clean: DataFrame) -> DataFrame:
    """Mean total fare by seats left at search time, non-stop and connecting apart."""
    return clean.groupBy("seatsRemaining", "isNonStop").agg(
        exact_mean("totalFare").alias("avg_total_fare"), F.count(F.lit(1)).cast("bigint").alias("itineraries")
    )


def route_fare_histogram(clean: DataFrame, width: int = 50) -> DataFrame:
    """Row counts per route in fare buckets of ``width`` dollars, labelled by their lower bound."""
    bucket = (F.floor(F.col("totalFare") / F.lit(width)) * width).cast("int").alias("bucket_low")
    return clean.groupBy(*ROUTE_KEYS, bucket).agg(F.count(F.lit(1)).cast("bigint").alias("itineraries"))


def monthly_route_fare_trend(clean: DataFrame) -> DataFrame:
    """Each route's monthly mean fare and its percent change from the calendar month before.

    The previous month is found by joining the (route, month) table with itself shifted by
    one month, so a gap month gives NULL instead of reaching further back.
    """
    first_day = F.trunc("flightDate", "month")
    monthly = clean.groupBy(*ROUTE_KEYS, first_day.alias("__m")).agg(exact_mean("totalFare").alias("avg_total_fare"))
    previous = monthly.select(
        *ROUTE_KEYS, F.add_months("__m", 1).alias("__m"), F.col("avg_total_fare").alias("previous_month_avg")
    )
    joined = monthly.join(previous, [*ROUTE_KEYS, "__m"], "left")
    prev = F.col("previous_month_avg")
    return joined.select(
        *ROUTE_KEYS,
        F.date_format("__m", "yyyy-MM").alias("month"),
        "avg_total_fare",
        prev,
        F.try_divide(F.lit(100.0) * (F.col("avg_total_fare") - prev), prev).alias("pct_change"),
    )


def airport_destination_counts(clean: DataFrame) -> DataFrame:
    """Distinct destinations served by each origin, and its itinerary count."""
    return clean.groupBy("startingAirport").agg(
        F.count_distinct("destinationAirport").cast("bigint").alias("distinct_destinations"),
        F.count(F.lit(1)).cast("bigint").alias("itineraries"),
    )


# What the index returns, in SQL (DuckDB dialect) over ``cs``, the cleaned rows with a valid search date.
LIKE_FOR_LIKE_FARE_INDEX_SQL = """
WITH p AS (
  SELECT startingAirport AS a, destinationAirport AS b, isNonStop AS n, flightDate - searchDate AS ahead, strftime(searchDate, '%Y-%m') AS m, avg(CAST(totalFare AS DOUBLE)) AS price
  FROM cs WHERE totalFare > 0 GROUP BY ALL),
  s AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM p)),
  r AS (SELECT s.m, count(q.price) AS matched, exp(avg(ln(p.price / q.price))) AS ratio
        FROM s JOIN p USING (m) LEFT JOIN p q ON q.m = s.before AND (q.a, q.b, q.n, q.ahead) = (p.a, p.b, p.n, p.ahead) GROUP BY s.m)
SELECT m, matched, ratio, 100 * exp(sum(coalesce(ln(ratio), 0)) OVER (ORDER BY m)) FROM r
"""


def like_for_like_fare_index(clean: DataFrame) -> DataFrame:
    """Monthly fare index over the products that are sold in a month and in the one before it.

    A product is a route, non-stop or not, booked a number of days ahead; its price is the mean
    fare of a month of searches. The index starts at 100 and moves with the geometric mean of the
    matched products' price changes, so a changed mix of products leaves it alone.
    """
    product = ["startingAirport", "destinationAirport", "isNonStop", "days_ahead"]
    priced = clean.where("totalFare > 0").withColumns({"days_ahead": F.datediff("flightDate", "searchDate"), "searchMonth": month_of("searchDate")})
    prices = priced.groupBy(*product, "searchMonth").agg(exact_mean("totalFare").alias("price"))
    # One row for each calendar month searched.
    months = prices.select("searchMonth").distinct().withColumn("month_no", F.row_number().over(Window.orderBy("searchMonth")))
    over_time = Window.partitionBy(*product).orderBy("month_no")
    matched = F.lag("month_no").over(over_time) == F.col("month_no") - 1
    change = F.when(matched, F.ln(F.col("price") / F.lag("price").over(over_time)))
    monthly = prices.join(F.broadcast(months), "searchMonth").withColumn("change", change).groupBy("searchMonth").agg(
        F.count("change").alias("matched_products"), F.avg("change").alias("change")
    )
    so_far = Window.orderBy("searchMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "searchMonth", "matched_products", F.exp("change").alias("price_ratio"),
        (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(so_far))).alias("fare_index"),
    )
