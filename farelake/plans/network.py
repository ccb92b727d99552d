"""The route network: airports as nodes, routes offered in the cleaned itineraries as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators import graph


def route_edges(clean: DataFrame) -> DataFrame:
    """One edge per directed route (exact airport text) with its itinerary count as weight."""
    return clean.groupBy(
        F.col("startingAirport").alias("src"), F.col("destinationAirport").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))


def airport_reachability(clean: DataFrame) -> DataFrame:
    """Fewest flights from every airport to every other airport it can reach."""
    hops = graph.shortest_hops(route_edges(clean))
    return hops.select(
        F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.col("hops").cast("int")
    )


def airport_pagerank(clean: DataFrame) -> DataFrame:
    """PageRank of each airport with routes weighted by itinerary counts."""
    ranks = graph.pagerank(route_edges(clean))
    return ranks.select(F.col("node").alias("airport"), F.col("rank").alias("pagerank"))


def route_shortest_distance(clean: DataFrame) -> DataFrame:
    """Least miles between airports over chains of non-stop flights.

    An edge is a route with a non-stop itinerary; its length is the least non-stop distance.
    """
    nonstop = clean.where(F.col("isNonStop")).select(
        F.col("startingAirport").alias("src"),
        F.col("destinationAirport").alias("dst"),
        F.col("totalTravelDistance").cast("bigint").alias("length"),
    )
    paths = graph.shortest_paths(nonstop)
    return paths.select(
        F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.col("length").alias("shortest_miles")
    )


def airport_connected_components(clean: DataFrame) -> DataFrame:
    """Each airport with the smallest airport text of its undirected connected group."""
    comps = graph.connected_components(route_edges(clean))
    return comps.select(F.col("node").alias("airport"), "component")
