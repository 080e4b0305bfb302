"""Predict an airborne flight's remaining time to landing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S
from skytally.functions.columns import all_not_null
from skytally.functions.geo import KMH_PER_KNOT, haversine_km, is_valid_coordinate
from skytally.models.training import fit_linear, is_last_day
from skytally.operators.flights import filter_timed
from skytally.operators.ordered import with_running_aggregates, time_slice
from skytally.workspace import materialize

# Typical jet cruising speed, used as a fallback when the training flights report no speed.
DEFAULT_KNOTS = 450.0
# Below this fraction of the typical speed, a flight is climbing or descending, so its low speed is temporary.
CRUISE_SHARE = 0.85
REWEIGHTINGS = 2

_FEATURES = ("km", "root_km", "cruise_s")


def build_landing_examples(positions: DataFrame) -> DataFrame:
    """Return remaining ``km``, ``knots`` and the ``actual_s`` label for each airborne report followed by a landing."""
    dest_cols = ("destination_airport_lat", "destination_airport_lon")
    is_usable = F.col("on_ground") | (
        all_not_null(*dest_cols) & is_valid_coordinate("current_lat", "current_lon")
    )
    remaining_km = haversine_km("current_lat", "current_lon", *dest_cols)
    reports = materialize(
        filter_timed(positions)
        .filter(is_usable)
        .groupBy("aircraft_id", "time", "on_ground")
        .agg(F.min(remaining_km).alias("km"), F.max("ground_speed").alias("knots"))
    )
    # In descending time order, with airborne rows first on ties, the running minimum ground time is the next landing.
    with_sort_key = reports.withColumns(
        {
            "step": F.struct(-F.col("time"), "on_ground"),
            "grounded_at": F.when(F.col("on_ground"), F.col("time")),
        }
    )
    slice_id = time_slice(-F.col("time"))
    with_landing = with_running_aggregates(
        with_sort_key,
        ["aircraft_id"],
        "step",
        slice_id,
        {"lands_at": "grounded_at"},
        combine=F.min,
    )
    examples = with_landing.filter(~F.col("on_ground") & all_not_null("lands_at"))
    return examples.select(
        "aircraft_id",
        "time",
        "km",
        "knots",
        (F.col("lands_at") - F.col("time")).alias("actual_s"),
    )


def _with_features(reports: DataFrame, typical_knots: float) -> DataFrame:
    knots = F.when(
        F.col("knots") >= CRUISE_SHARE * typical_knots, F.col("knots")
    ).otherwise(typical_knots)
    return reports.withColumns(
        {
            "root_km": F.sqrt("km"),
            "cruise_s": F.col("km") / (knots * KMH_PER_KNOT) * HOUR_S,
        }
    )


@dataclass(frozen=True)
class LandingTimeModel:
    """Linear regression on the remaining distance and the time needed to cover it at cruising speed."""

    usual_knots: float
    seconds: Column

    @classmethod
    def fit(cls, examples: DataFrame) -> "LandingTimeModel":
        """Minimize absolute error by iteratively reweighted least squares, to be robust to glitches and diversions."""
        moving_knots = F.when(F.col("knots") >= 1, F.col("knots"))
        num_examples, median_knots = examples.agg(
            F.count("*"), F.percentile_approx(moving_knots, 0.5)
        ).first()
        typical_knots = median_knots or DEFAULT_KNOTS
        prediction = F.col("cruise_s")
        for _ in range(REWEIGHTINGS if num_examples else 0):
            weight = 1 / F.greatest(F.abs(F.col("actual_s") - prediction), F.lit(60.0))
            prediction = fit_linear(
                _with_features(examples, typical_knots), _FEATURES, "actual_s", weight
            )
        return cls(typical_knots, prediction)

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to a batch or streaming DataFrame with ``km`` and ``knots`` columns."""
        prediction = F.greatest(self.seconds, F.lit(0.0)).alias("predicted_s")
        return _with_features(reports, self.usual_knots).select(
            *reports.columns, prediction
        )


def backtest_landing_time(positions: DataFrame) -> DataFrame:
    """Fit on earlier flights and predict every example from the last day's flights."""
    last_day_flights = materialize(
        positions.filter(is_last_day(positions)).select("aircraft_id").distinct()
    )
    held_out = last_day_flights.withColumn("held_out", F.lit(True))
    examples = materialize(
        build_landing_examples(positions).join(held_out, "aircraft_id", "left")
    )
    model = LandingTimeModel.fit(examples.filter(F.isnull("held_out")))
    return model.predict(examples.filter("held_out")).select(
        "aircraft_id", "time", "actual_s", "predicted_s"
    )
