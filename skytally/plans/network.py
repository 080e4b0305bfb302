"""Graph analytics reports on the route network."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import network
from skytally.sources.datasets import read_history, read_tables


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each airport in the route network."""
    return network.compute_airport_pagerank(read_history(spark, data_dir))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return network.find_airline_network_components(read_history(spark, data_dir))


def airport_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airports reachable from each airport and summarize the minimum legs needed."""
    return network.compute_airport_reachability(read_history(spark, data_dir))


def shortest_km_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances over the route network from the best-connected airport."""
    return network.compute_shortest_km_from_hub(read_history(spark, data_dir))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival time at each other airport, starting from the busiest airport."""
    return network.compute_earliest_arrivals(read_history(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airport communities based on flight traffic."""
    return network.detect_airport_communities(
        *read_tables(spark, data_dir, "flight_history", "airports", "countries")
    )
