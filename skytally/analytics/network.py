"""Graph analytics on the flight network, with airports as nodes and flown routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analytics.traffic import MIN_CONNECTION_S
from skytally.functions.columns import all_not_null
from skytally.functions.geo import ROUTE_COORDINATES, route_km
from skytally.operators import graphs
from skytally.operators.communities import find_communities
from skytally.operators.flights import filter_known_airline, build_timetable
from skytally.operators.listings import get_current_entries
from skytally.workspace import materialize


def _extract_route_edges(positions: DataFrame, *columns: str) -> DataFrame:
    """Select (src, dst, `columns`) from rows that describe a flight between two different airports."""
    src = F.col("origin_airport_iata")
    dst = F.col("destination_airport_iata")
    return positions.filter(all_not_null("aircraft_id") & (src != dst)).select(
        src.alias("src"), dst.alias("dst"), *columns
    )


def _aggregate_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(
        F.count_distinct("aircraft_id").alias("weight")
    )


def _find_hub(edges: DataFrame) -> str | None:
    """Return the airport with the highest out-degree, breaking ties by the smallest code."""
    busiest = edges.groupBy("src").count().orderBy(F.desc("count"), "src").first()
    return busiest and busiest["src"]


def compute_airport_pagerank(positions: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by flight count."""
    routes = materialize(
        _aggregate_edge_weights(_extract_route_edges(positions, "aircraft_id"))
    )
    outbound_counts = routes.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("out_flights")
    )
    ranked = (
        graphs.pagerank(routes)
        .join(outbound_counts, "node", "left")
        .fillna(0, ["out_flights"])
    )
    return ranked.select(F.col("node").alias("airport_iata"), "out_flights", "score")


def find_airline_network_components(positions: DataFrame) -> DataFrame:
    """Find the connected components of each airline's route network."""
    routes = materialize(
        _extract_route_edges(filter_known_airline(positions), "airline_name").distinct()
    )
    components = graphs.connected_components(routes, ["airline_name"])
    sizes = components.groupBy("airline_name", "component").agg(
        F.count("*").alias("component_size")
    )
    with_size = components.join(sizes, ["airline_name", "component"])
    return with_size.select(
        "airline_name",
        F.col("node").alias("airport_iata"),
        "component",
        "component_size",
    )


def compute_airport_reachability(positions: DataFrame) -> DataFrame:
    """Count the other airports reachable from each airport and summarize the minimum number of legs needed."""
    hop_counts = graphs.count_nodes_by_hops(
        materialize(_extract_route_edges(positions).distinct())
    )
    legs = F.col("hops")
    destination_count = F.when(legs > 0, F.col("reached")).otherwise(0)
    return hop_counts.groupBy(F.col("node").alias("airport_iata")).agg(
        F.sum(destination_count).alias("reachable"),
        F.sum(F.when(legs <= 1, destination_count)).alias("nonstop"),
        F.sum(F.when(legs <= 2, destination_count)).alias("within_two"),
        F.nullif(F.max(legs), F.lit(0)).alias("max_legs"),
        F.try_divide(F.sum(legs * destination_count), F.sum(destination_count)).alias(
            "mean_legs"
        ),
    )


def compute_shortest_km_from_hub(
    positions: DataFrame, hub: str | None = None
) -> DataFrame:
    """Compute shortest-path distances over flown routes from `hub`, by default the airport with the most routes."""
    route_variants = (
        _extract_route_edges(positions, *ROUTE_COORDINATES)
        .filter(all_not_null(*ROUTE_COORDINATES))
        .distinct()
    )
    routes = materialize(
        route_variants.groupBy("src", "dst").agg(F.min(route_km()).alias("km"))
    )
    hub_iata = F.lit(hub or _find_hub(routes)).cast("string")
    # Break distance ties by fewest legs, so zero-length legs cannot form a cycle.
    initial_path = F.struct(
        F.lit(0.0).alias("km"),
        F.lit(0).alias("legs"),
        F.lit(None).cast("string").alias("via"),
    )
    extended_path = F.expr(
        "struct(value.km + km AS km, value.legs + 1 AS legs, src AS via)"
    )
    source_node = positions.sparkSession.range(1).select(
        hub_iata.alias("node"), initial_path.alias("value")
    )
    return graphs.bellman_ford(source_node, routes, extended_path).select(
        hub_iata.alias("hub_iata"),
        F.col("node").alias("airport_iata"),
        F.col("value.km").alias("path_km"),
        F.col("value.via").alias("via_iata"),
    )


def compute_earliest_arrivals(
    positions: DataFrame,
    hub: str | None = None,
    min_connection_s: int = MIN_CONNECTION_S,
) -> DataFrame:
    """Compute a passenger's earliest arrival time at each other airport from `hub`, by default the busiest origin."""
    flights = materialize(
        build_timetable(positions).selectExpr(
            "origin_iata AS src", "destination_iata AS dst", "departs", "arrives"
        )
    )
    hub_iata = F.lit(hub or _find_hub(flights)).cast("string")
    initial_arrival = F.lit(-min_connection_s).cast("long")
    source_node = positions.sparkSession.range(1).select(
        hub_iata.alias("node"), initial_arrival.alias("value")
    )
    connection_arrival = F.when(
        F.col("departs") >= F.col("value") + min_connection_s, F.col("arrives")
    )
    arrivals = graphs.bellman_ford(source_node, flights, connection_arrival).filter(
        F.col("node") != hub_iata
    )
    return arrivals.select(
        hub_iata.alias("hub_iata"),
        F.col("node").alias("airport_iata"),
        F.col("value").alias("arrival_time"),
    )


def detect_airport_communities(
    positions: DataFrame, airports: DataFrame, countries: DataFrame
) -> DataFrame:
    """Detect airport communities from traffic. Their modularity is at least that of grouping by continent."""
    undirected_edges = _extract_route_edges(positions, "aircraft_id").withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )
    airport_countries = get_current_entries(
        airports, F.col("iata"), F.col("country")
    ).toDF("node", "country")
    continents = airport_countries.join(countries, "country").select(
        "node", F.col("continent").alias("group")
    )
    labels, modularity = find_communities(
        _aggregate_edge_weights(undirected_edges), continents
    )
    return labels.select(
        F.col("node").alias("airport_iata"),
        "strength",
        "community",
        F.lit(modularity).alias("modularity"),
    )
