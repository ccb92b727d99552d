"""Approximate route summaries for very large loads, and a per-route random sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.sampling import stratified_sample
from farelake.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from farelake.schemas import ROUTE

ROUTE_KEYS = list(ROUTE)

# Default sampling fraction and seed of the exploration sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260301


# Allowed rank error of the approximate quantiles, as a share of a route's rows.
QUANTILE_RANK_ERROR = 0.01


def route_fare_quantiles_approx(clean: DataFrame, rank_error: float = QUANTILE_RANK_ERROR) -> DataFrame:
    """Approximate median and 90th percentile of total fare per route.

    The sketch is asked for the rank just inside the lower edge of the allowed band
    (q - 0.95 * rank_error), so that repeated fares, which lift the count of values at or
    below the answer, cannot push it past the upper edge. Its own rank error (1/10000)
    keeps it inside the lower edge.
    """
    targets = [max(0.0, q - 0.95 * rank_error) for q in (0.5, 0.9)]
    agg = clean.groupBy(*ROUTE_KEYS).agg(approx_quantiles(F.col("totalFare").cast("double"), targets).alias("__q"))
    return agg.select(
        *ROUTE_KEYS, F.col("__q")[0].alias("p50_total_fare"), F.col("__q")[1].alias("p90_total_fare")
    )


def route_distinct_legs_approx(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct legs per route from a HyperLogLog++ sketch."""
    return clean.groupBy(*ROUTE_KEYS).agg(approx_distinct("legId").cast("bigint").alias("approx_distinct_legs"))


def heavy_hitter_routes_approx(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all itineraries, found with a frequent-items summary."""
    return heavy_hitters(clean, ROUTE_KEYS, share=share, floor=share / 2)


def stratified_itinerary_sample(
    clean: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """About ``fraction`` of every route's itineraries (at least one), uniformly at random."""
    rows = clean.select("id", "legId", "flightDate", *ROUTE_KEYS, "totalFare")
    return stratified_sample(rows, ROUTE_KEYS, fraction, seed)
