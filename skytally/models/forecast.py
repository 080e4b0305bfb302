"""Forecast each airport's active outbound flights for the next 24 hours.

Traffic has daily seasonality. The forecast blends an airport's mean at the same hour, its mean over
the neighbouring hours and its mean over the whole day, with weights fitted on the last observed day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, HOUR_S
from skytally.functions.columns import floor_to, all_not_null
from skytally.models.training import fit_linear
from skytally.operators.flights import filter_timed
from skytally.workspace import materialize

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 28

_FEATURES = ("same_hour", "nearby_hours", "all_day")


def count_hourly_flights(positions: DataFrame) -> DataFrame:
    """Count distinct outbound flights as (airport_iata, hour_start, flights), omitting hours with no flights."""
    outbound = filter_timed(positions).filter(all_not_null("origin_airport_iata"))
    group_keys = F.col("origin_airport_iata").alias("airport_iata"), floor_to(
        "time", HOUR_S
    ).alias("hour_start")
    return outbound.groupBy(*group_keys).agg(
        F.count_distinct("aircraft_id").alias("flights")
    )


def _build_seasonal_features(hourly_counts: DataFrame, start: int) -> DataFrame:
    """Build features for the 24 hours from `start`, for each airport that had flights before it."""
    days_ago = F.floor((start - 1 - F.col("hour_start")) / DAY_S)
    history = hourly_counts.filter(F.col("hour_start") < start).withColumns(
        {
            "weight": F.pow(0.5, days_ago / HALF_LIFE_DAYS),
            "hour_start": F.col("hour_start") + (days_ago + 1) * DAY_S,
        }
    )
    flights = F.col("flights")
    weight = F.col("weight")
    # Count each day in proportion to its network-wide coverage in that hour, so outages don't lower the means.
    network_totals = history.groupBy("hour_start", "weight").agg(
        F.sum("flights").cast("double").alias("flights")
    )
    effective_days = F.try_divide(
        F.pow(F.sum(weight * flights), 2), F.sum(weight * flights * flights)
    )
    coverage = network_totals.groupBy("hour_start").agg(effective_days.alias("days"))

    forecast_hours = F.sequence(
        F.lit(start).cast("long"), F.lit(start + DAY_S - HOUR_S), F.lit(HOUR_S)
    )
    hour_spine = (
        history.select("airport_iata")
        .distinct()
        .withColumn("hour_start", F.explode(forecast_hours))
    )
    by_airport_hour = history.unionByName(hour_spine, allowMissingColumns=True).groupBy(
        "airport_iata", "hour_start"
    )
    weighted_totals = by_airport_hour.agg(
        F.sum(weight * flights).alias("flights")
    ).join(coverage, "hour_start", "left")
    same_hour = F.coalesce(F.try_divide("flights", "days"), F.lit(0.0))
    airport_window = Window.partitionBy("airport_iata")
    return weighted_totals.select(
        "airport_iata",
        "hour_start",
        same_hour.alias("same_hour"),
        F.avg(same_hour)
        .over(airport_window.orderBy("hour_start").rowsBetween(-1, 1))
        .alias("nearby_hours"),
        F.avg(same_hour).over(airport_window).alias("all_day"),
    )


def _with_actuals(df: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    return df.join(hourly_counts, ["airport_iata", "hour_start"], "left").fillna(
        0, ["flights"]
    )


def forecast_day(hourly_counts: DataFrame, start: int) -> DataFrame:
    """Return ``forecast_flights`` for the 24 hours from `start`, using only earlier `count_hourly_flights` rows."""
    training_data = materialize(
        _with_actuals(
            _build_seasonal_features(hourly_counts, start - DAY_S), hourly_counts
        )
    )
    forecast = F.col("same_hour")
    if not training_data.filter((F.col("flights") > 0) & (forecast > 0)).isEmpty():
        forecast = F.greatest(
            fit_linear(training_data, _FEATURES, "flights", intercept=False), F.lit(0.0)
        )
    return _build_seasonal_features(hourly_counts, start).select(
        "airport_iata", "hour_start", forecast.alias("forecast_flights")
    )


def backtest_forecast(positions: DataFrame) -> DataFrame:
    """Forecast the last 24 complete hours from earlier data and return the forecasts alongside the actuals."""
    hourly_counts = materialize(count_hourly_flights(positions))
    last_hour = hourly_counts.agg(F.max("hour_start")).first()[0] or 0
    results = _with_actuals(
        forecast_day(hourly_counts, last_hour - DAY_S), hourly_counts
    )
    return results.select(
        "airport_iata",
        "hour_start",
        F.col("flights").alias("actual_flights"),
        "forecast_flights",
    )
