"""Score flights for anomalous paths, speeds and timing.

Baselines use the median and interquartile range, which are robust to outliers. For a route or aircraft
model with few flights, both are shrunk towards the network-wide values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S
from skytally.functions.columns import all_not_null
from skytally.functions.geo import haversine_km
from skytally.functions.markers import case_insensitive_key
from skytally.models import corridors
from skytally.operators.flights import ROUTE, filter_airborne, latest_route
from skytally.operators.tracks import (
    MAX_GAP_S,
    MAX_SPEED_KMH,
    speed_kmh,
    get_track_legs,
)
from skytally.sizing import prepare_for_skew_join
from skytally.workspace import materialize

# Weight of the network-wide prior, in flights, in each route or aircraft model baseline.
PRIOR_FLIGHTS = 10
# A shorter track may be all climb and descent, so it is not expected to reach cruising speed or to be straight.
CRUISING_KM = 100.0
# A leg is a glitch if its speed exceeds both MAX_SPEED_KMH and this multiple of the flight's median leg speed.
GLITCH_FACTOR = 1.5
NO_TRACK_REASON = "no track"
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class AnomalyMetric:
    """A metric to score: its `measure` column, its peer group keys, and a lower bound on its standard deviation."""

    measure: str
    peers: tuple[str, ...]
    min_spread: float


ANOMALY_METRICS = {
    "path": AnomalyMetric("detour", ROUTE, 0.01),
    "corridor": AnomalyMetric("off_corridor", ROUTE, 1.0),
    "speed": AnomalyMetric("cruise_kmh", ("aircraft_code",), 10.0),
    "timing": AnomalyMetric("lost_s", ROUTE, 120.0),
}


def compute_flight_metrics(positions: DataFrame) -> DataFrame:
    """Return each flight's route, aircraft model and `ANOMALY_METRICS` values, null where data is insufficient.

    ``lost_s`` is the time spent beyond flying the same path at the flight's own cruising speed. It captures climb,
    descent and holding, and is largely independent of route length. ``off_corridor`` is the distance to the
    route's nearest corridor in corridor widths, downweighted when that corridor has low support.
    """
    km, seconds = F.col("km"), F.col("seconds")
    speed = speed_kmh(km, seconds)
    all_legs = materialize(
        get_track_legs(filter_airborne(positions)).filter(seconds <= MAX_GAP_S)
    )
    median_speeds = all_legs.groupBy("aircraft_id").agg(
        F.percentile_approx(speed, 0.5, 100).alias("usual_kmh")
    )
    is_plausible = speed <= F.greatest(
        F.lit(MAX_SPEED_KMH), GLITCH_FACTOR * F.col("usual_kmh")
    )
    valid_legs = all_legs.join(
        prepare_for_skew_join(median_speeds, "aircraft_id"), "aircraft_id"
    ).filter(is_plausible)
    start = F.min("previous")
    end = F.max(F.struct("time", "lat", "lon"))
    track_stats = (
        materialize(valid_legs)
        .groupBy("aircraft_id")
        .agg(
            F.sum(km).alias("km"),
            speed_kmh(F.sum(km), F.sum(seconds)).alias("mean_speed_kmh"),
            (end["time"] - start["time"]).alias("seconds"),
            haversine_km(start["lat"], start["lon"], end["lat"], end["lon"]).alias(
                "direct_km"
            ),
            F.percentile_approx(speed, 0.7, 100).alias("cruise_kmh"),
        )
    )
    flights = (
        positions.filter(all_not_null("aircraft_id"))
        .groupBy("aircraft_id")
        .agg(
            latest_route().alias("route"),
            F.max(case_insensitive_key("aircraft_code")).alias("aircraft_code"),
        )
    )
    # Impute the distance flown during gaps and glitches from the flight's own mean speed.
    extra_km = F.col("mean_speed_kmh") * seconds / HOUR_S - F.col("direct_km")
    detour = 1 + extra_km / F.greatest("direct_km", F.lit(CRUISING_KM))
    points = corridors.project_points_onto_routes(
        positions, materialize(corridors.get_routes_with_coordinates(positions))
    )
    assignments = corridors.assign_corridors(
        materialize(corridors.build_offset_profiles(points))
    )
    return (
        flights.join(track_stats, "aircraft_id", "left")
        .join(assignments, "aircraft_id", "left")
        .select(
            "aircraft_id",
            "route.origin_iata",
            "route.destination_iata",
            "aircraft_code",
            "km",
            detour.alias("detour"),
            (
                F.col("widths") * F.col("support") / (F.col("support") + PRIOR_FLIGHTS)
            ).alias("off_corridor"),
            "cruise_kmh",
            (seconds * (1 - F.try_divide("mean_speed_kmh", "cruise_kmh"))).alias(
                "lost_s"
            ),
        )
    )


def _quartiles(aspect: AnomalyMetric) -> Column:
    return F.percentile_approx(aspect.measure, [0.25, 0.5, 0.75])


def score_flights(flights: DataFrame) -> DataFrame:
    """Add an absolute robust z-score per metric, the highest as ``score``, and that metric's name as ``reason``.

    A flight whose metrics are all null gets a null score and the reason `NO_TRACK_REASON`.
    """
    scored = flights
    global_quartiles = flights.agg(*map(_quartiles, ANOMALY_METRICS.values())).first()
    for (name, metric), prior_quartiles in zip(
        ANOMALY_METRICS.items(), global_quartiles
    ):
        groups = flights.filter(all_not_null(*metric.peers)).groupBy(*metric.peers)
        baselines = materialize(
            groups.agg(
                _quartiles(metric).alias("own"), F.count(metric.measure).alias("peers")
            )
        )
        peer_weight = F.col("peers") / (F.col("peers") + PRIOR_FLIGHTS)
        q1, median, q3 = (
            F.coalesce(
                peer_weight * F.col("own")[i] + (1 - peer_weight) * prior, F.lit(prior)
            )
            for i, prior in enumerate(prior_quartiles or [0.0, 0.0, 0.0])
        )
        robust_stddev = F.greatest(
            (q3 - q1) / _IQR_PER_STDDEV, F.lit(metric.min_spread)
        )
        z_score = (F.col(metric.measure) - median) / robust_stddev
        is_exempt = (z_score < 0) & (
            (F.col("km") < CRUISING_KM) | F.lit(metric.measure == "off_corridor")
        )
        metric_score = (
            F.when(is_exempt, 0.0).otherwise(F.abs(z_score)).alias(f"{name}_score")
        )
        scored = scored.join(baselines, list(metric.peers), "left").select(
            *scored.columns, metric_score
        )
    scores = (
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("reason"))
        for name in ANOMALY_METRICS
    )
    top_metric = F.greatest(*scores)
    reason = F.when(all_not_null(top_metric["score"]), top_metric["reason"]).otherwise(
        NO_TRACK_REASON
    )
    return scored.withColumns({"score": top_metric["score"], "reason": reason})


def track_anomaly_scores(positions: DataFrame) -> DataFrame:
    """Compute baselines from all flights and score each flight against them."""
    return score_flights(materialize(compute_flight_metrics(positions)))
