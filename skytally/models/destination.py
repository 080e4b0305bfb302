"""Predict a flight's destination from its origin, its airline and its first half hour in the air."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, HOUR_S
from skytally.functions.columns import floor_to, all_not_null
from skytally.functions.geo import (
    bearing_degrees,
    haversine_km,
    is_valid_coordinate,
    wrap_degrees,
)
from skytally.functions.markers import case_insensitive_key
from skytally.models.training import is_last_day
from skytally.operators.flights import latest_route
from skytally.sizing import get_default_parallelism, is_small
from skytally.workspace import materialize

OBSERVED_S = 1800
MOMENT_S = 300
# Positions closer to the origin than this do not give a meaningful course.
MIN_COURSE_KM = 10
DEGREES_PER_BIN = 2
_BINS = 180 // DEGREES_PER_BIN + 1
# Target partition size. A task holds a score for every candidate of each of its flights.
SCORES_PER_TASK = 500_000

# Feature combinations used to look up candidate destinations from historical flights, most specific first.
CONTEXTS = (
    ("origin_iata", "airline", "slot"),
    ("origin_iata", "airline"),
    ("origin_iata",),
    ("airline",),
)
_CLUES = ("origin_iata", "airline", "slot")


def add_early_flight_features(positions: DataFrame, flights: DataFrame) -> DataFrame:
    """Add early-flight features to `flights` (aircraft_id, airborne_at) without using any destination column.

    The features are the ``airline``, the two-hour ``slot`` of the day, the ``origin`` point and the ``course`` from it.
    """
    origin_cols = ("origin_airport_lat", "origin_airport_lon")
    position_cols = ("current_lat", "current_lon")
    has_course = is_valid_coordinate(*position_cols) & (
        haversine_km(*origin_cols, *position_cols) >= MIN_COURSE_KM
    )
    # Pre-aggregate to a few rows per flight and hour before joining to flights.
    time_buckets = positions.groupBy("aircraft_id", floor_to("time", MOMENT_S)).agg(
        F.max("time").alias("until"),
        F.max(case_insensitive_key("airline_icao")).alias("airline"),
        F.max(F.when(has_course, F.struct("time", *origin_cols, *position_cols))).alias(
            "sighting"
        ),
    )
    features = (
        time_buckets.join(flights.select("aircraft_id", "airborne_at"), "aircraft_id")
        .filter(
            F.isnull("airborne_at")
            | (F.col("until") <= F.col("airborne_at") + OBSERVED_S)
        )
        .groupBy("aircraft_id")
        .agg(F.max("airline").alias("airline"), F.max("sighting").alias("sighting"))
        .select("aircraft_id", "airline", "sighting.*")
        .withColumns(
            {
                "origin": F.array(*origin_cols),
                "course": bearing_degrees(*origin_cols, *position_cols),
            }
        )
        .drop("time", *origin_cols, *position_cols)
    )
    slot = F.floor(F.col("airborne_at") % DAY_S / (2 * HOUR_S))
    return flights.join(features, "aircraft_id", "left").withColumn("slot", slot)


def _explode_contexts() -> Column:
    """Explode into one row for each of `CONTEXTS` whose columns are all non-null."""
    context_keys = [
        F.when(
            all_not_null(*cols),
            F.struct(
                *(
                    F.when(F.lit(name in cols), F.col(name)).alias(name)
                    for name in _CLUES
                )
            ),
        )
        for cols in CONTEXTS
    ]
    return F.explode(F.array_compact(F.array(*context_keys))).alias("context")


def _off_course_bin() -> Column:
    """Bin the angle between a flight's course and the bearing from its origin to ``site``, a [lat, lon] pair."""
    origin = F.col("origin")
    destination = F.col("site")
    bearing = bearing_degrees(origin[0], origin[1], destination[0], destination[1])
    return F.floor(
        F.abs(wrap_degrees(F.col("course") - bearing)) / DEGREES_PER_BIN
    ).cast("int")


def _compute_priors(flights: DataFrame) -> DataFrame:
    """Return (context, candidate, prior): the smoothed share of each context's flights that went to each airport."""
    # Aircraft make return trips, so also count each flight in the reverse direction, with a null time slot.
    outbound = flights.selectExpr("destination_iata AS candidate", *_CLUES)
    inbound = flights.selectExpr(
        "origin_iata AS candidate", "destination_iata AS origin_iata", "airline"
    )
    bidirectional = outbound.unionByName(inbound, allowMissingColumns=True)
    counts = (
        bidirectional.select(_explode_contexts(), "candidate")
        .groupBy("context", "candidate")
        .count()
    )
    # Witten-Bell smoothing: downweight contexts with many distinct destinations.
    totals = counts.groupBy("context").agg(
        (F.sum("count") + F.count("*")).alias("total")
    )
    return counts.join(totals, "context").selectExpr(
        "context", "candidate", "count / total AS prior"
    )


def _compute_course_likelihood_ratios(flights: DataFrame) -> list[float]:
    """Return the likelihood of the true destination falling in each `_off_course_bin`, relative to uniform."""
    bins = flights.select(_off_course_bin().alias("bin")).filter(all_not_null("bin"))
    histogram = dict(bins.groupBy("bin").count().collect())
    expected_count = sum(histogram.values()) / _BINS
    return [
        (histogram.get(bin_index, 0) + 0.1) / (expected_count + 0.1)
        for bin_index in range(_BINS)
    ]


@dataclass(frozen=True)
class DestinationModel:
    """Naive Bayes classifier that scores an airport as its context prior times the course likelihood ratio."""

    priors: DataFrame
    course_odds: list[float]
    commonest: str | None

    @classmethod
    def fit(cls, flights: DataFrame) -> "DestinationModel":
        """Fit on `add_early_flight_features` rows labelled with ``destination_iata`` and its [lat, lon] ``site``."""
        median_coordinates = F.array(
            *(F.percentile_approx(F.col("site")[axis], 0.5, 100) for axis in (0, 1))
        )
        by_destination = flights.groupBy(F.col("destination_iata").alias("candidate"))
        airports = materialize(
            by_destination.agg(
                median_coordinates.alias("site"), F.count("*").alias("arrivals")
            )
        )
        busiest_airport = airports.orderBy(F.desc("arrivals"), "candidate").first()
        priors = materialize(
            _compute_priors(flights).join(airports.drop("arrivals"), "candidate")
        )
        return cls(
            priors,
            _compute_course_likelihood_ratios(flights),
            busiest_airport and busiest_airport["candidate"],
        )

    def predict(self, flights: DataFrame) -> DataFrame:
        """Return (aircraft_id, predicted_iata) for the output of `add_early_flight_features`.

        Flights with no matching context fall back to the most frequent destination.
        """
        likelihood_ratio = F.coalesce(
            F.get(F.lit(self.course_odds), _off_course_bin()), F.lit(1.0)
        )
        top_candidates = (
            self._candidates(flights)
            .groupBy("aircraft_id", "candidate")
            .agg(F.sum(F.col("prior") * likelihood_ratio).cast("float").alias("score"))
            .groupBy("aircraft_id")
            .agg(
                F.min_by("candidate", F.struct(-F.col("score"), "candidate")).alias(
                    "best"
                )
            )
        )
        prediction = F.coalesce("best", F.lit(self.commonest)).alias("predicted_iata")
        return flights.join(top_candidates, "aircraft_id", "left").select(
            "aircraft_id", prediction
        )

    def _candidates(self, flights: DataFrame) -> DataFrame:
        """Join flights to their context priors, partitioned by flight with about `SCORES_PER_TASK` rows per task.

        Each flight fans out to hundreds of candidates, so partitions sized by the flights alone would be far too large.
        """
        contexts = flights.select(
            "aircraft_id", "origin", "course", _explode_contexts()
        )
        flight_counts = contexts.groupBy("context").agg(F.count("*").alias("flights"))
        candidate_counts = self.priors.groupBy("context").agg(
            F.count("*").alias("candidates")
        )
        num_scores = (
            flight_counts.join(candidate_counts, "context")
            .agg(F.sum(F.col("flights") * F.col("candidates")))
            .first()[0]
        )
        num_partitions = max(
            get_default_parallelism(flights),
            math.ceil((num_scores or 0) / SCORES_PER_TASK),
        )
        if is_small(self.priors):
            # Repartition by flight before the broadcast join so that the candidates are scored without a shuffle.
            return contexts.repartition(num_partitions, "aircraft_id").join(
                F.broadcast(self.priors), "context"
            )
        return contexts.join(self.priors, "context").repartition(
            num_partitions, "aircraft_id"
        )


def backtest_destinations(positions: DataFrame) -> DataFrame:
    """Fit on earlier flights and predict the destination of every flight on the last day that has a route."""
    dest_cols = ("destination_airport_lat", "destination_airport_lon")
    labelled_flights = materialize(
        positions.filter(all_not_null("aircraft_id"))
        .groupBy("aircraft_id")
        .agg(
            latest_route().alias("route"),
            F.max(
                F.when(
                    all_not_null(*dest_cols),
                    F.struct("time", F.array(*dest_cols).alias("site")),
                )
            )["site"].alias("site"),
            F.min(
                F.when(~F.col("on_ground") & (F.col("time") > 0), F.col("time"))
            ).alias("airborne_at"),
            F.max(is_last_day(positions)).alias("held_out"),
        )
        .filter(all_not_null("route"))
        .select(
            "aircraft_id",
            "route.origin_iata",
            "route.destination_iata",
            "site",
            "airborne_at",
            "held_out",
        )
    )
    flights = materialize(add_early_flight_features(positions, labelled_flights))
    held_out = flights.filter("held_out")
    predictions = DestinationModel.fit(flights.filter(~F.col("held_out"))).predict(
        held_out.drop("destination_iata", "site")
    )
    actuals = held_out.select(
        "aircraft_id", "origin_iata", F.col("destination_iata").alias("actual_iata")
    )
    return actuals.join(predictions, "aircraft_id")
