"""Cluster airports by their hourly departure distribution, such as morning peaks or night freight."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, HOUR_S
from skytally.functions.columns import all_not_null
from skytally.operators.flights import filter_timed
from skytally.workspace import materialize

HOURS = range(24)
MIN_DEPARTURES = 3


def build_departure_profiles(positions: DataFrame) -> DataFrame:
    """Return each airport's ``departures`` count and ``profile``, the share of departures in each of 24 hours.

    Hours are in solar time, which avoids a time zone lookup.
    """
    outbound = filter_timed(positions).filter(
        all_not_null("origin_airport_iata", "origin_airport_lon")
    )
    solar_time = F.min("time") + F.max("origin_airport_lon") * (DAY_S / 360)
    by_flight = outbound.groupBy(
        F.col("origin_airport_iata").alias("airport_iata"), "aircraft_id"
    )
    departures = by_flight.agg(
        F.pmod(F.floor(solar_time / HOUR_S), F.lit(len(HOURS))).alias("hour")
    )
    hourly_shares = (F.count_if(F.col("hour") == hour) / F.count("*") for hour in HOURS)
    by_airport = departures.groupBy("airport_iata")
    profiles = by_airport.agg(
        F.count("*").alias("departures"), F.array(*hourly_shares).alias("profile")
    )
    return profiles.filter(F.col("departures") >= MIN_DEPARTURES)


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` column, retrying with a new seed in the rare case that a cluster is empty."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in count():
        model = KMeans(
            predictionCol="cluster", k=num_clusters, maxIter=300, tol=0.0, seed=seed
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(vectors).drop("features")


def cluster_airport_profiles(positions: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each airport's ``cluster`` and the Euclidean ``distance`` from its profile to the cluster centroid."""
    clustered = _assign_clusters(
        materialize(build_departure_profiles(positions)), num_clusters
    )
    centroids = clustered.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("mean")
    )
    squared_distance = sum(
        F.pow(F.col("profile")[hour] - F.col("mean")[hour], 2) for hour in HOURS
    )
    with_distance = clustered.join(centroids, "cluster").withColumn(
        "distance", F.sqrt(squared_distance)
    )
    return with_distance.select("airport_iata", "departures", "cluster", "distance")
