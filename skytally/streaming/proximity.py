"""Alerts for airborne flights that come close to each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.analytics.spatial import PROXIMITY_KM, PROXIMITY_WINDOW_S
from skytally.functions.clock import HOUR_S
from skytally.functions.columns import floor_to
from skytally.functions.geo import is_valid_coordinate
from skytally.operators.proximity import close_pairs
from skytally.streaming.feed import grounded, is_valid_report
from skytally.streaming.runs import Run
from skytally.streaming.tables import PeriodTable, UpsertTable
from skytally.workspace import materialize

_REPORT_KEY = ("aircraft_id", "time")
_PAIR_KEY = ("aircraft_a", "time_a", "aircraft_b", "time_b")
_POINTS_SCHEMA = (
    "aircraft_id string, time bigint, lat double, lon double, hour_start bigint"
)


def _get_min_distance_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(F.min("distance_km").alias("distance_km"))


def proximity_alerts(folder: str) -> UpsertTable:
    columns = "aircraft_a string, time_a bigint, aircraft_b string, time_b bigint, distance_km double"
    return UpsertTable(folder, columns, _get_min_distance_per_pair)


def watch_proximity(polls: DataFrame, folder: str, run: Run) -> list[StreamingQuery]:
    """Upsert each close pair of reports into `proximity_alerts` in the batch where its second report arrives.

    Each batch is joined to itself and to the stored points from the surrounding hours. Unlike a
    stream-stream join, this can detect skewed grid cells in each batch and split them across tasks.
    """
    alerts_table = proximity_alerts(folder)
    points_table = PeriodTable(f"{folder}/points", _POINTS_SCHEMA, "hour_start")
    airborne_reports = polls.filter(
        is_valid_report() & ~grounded() & is_valid_coordinate("latitude", "longitude")
    )
    points = airborne_reports.selectExpr(
        "lower(id) AS aircraft_id", "time", "latitude AS lat", "longitude AS lon"
    )
    overlapping_hours = F.explode(
        F.array(
            *(
                floor_to(F.col("time") + offset_s, HOUR_S)
                for offset_s in (-PROXIMITY_WINDOW_S, PROXIMITY_WINDOW_S)
            )
        )
    )
    is_different_flight = F.col("a.aircraft_id") != F.col("b.aircraft_id")
    ordered_pair_columns = [
        point[name]
        for point in (F.least("a", "b"), F.greatest("a", "b"))
        for name in _REPORT_KEY
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_points = materialize(batch_df.distinct())
        hours = points_table.periods_of(
            new_points.select(overlapping_hours.alias("hour_start"))
        )
        stored_points = points_table.read_periods(
            batch_df.sparkSession, hours, before=batch_id
        ).drop("hour_start")
        pairs = close_pairs(
            new_points,
            new_points.unionByName(stored_points),
            is_different_flight,
            PROXIMITY_KM,
            (-PROXIMITY_WINDOW_S, PROXIMITY_WINDOW_S),
        )
        alerts_table.upsert(
            _get_min_distance_per_pair(
                pairs.select(*ordered_pair_columns, "distance_km").toDF(
                    *_PAIR_KEY, "distance_km"
                )
            ),
            batch_id,
        )
        points_table.write(
            new_points.withColumn("hour_start", floor_to("time", HOUR_S)),
            batch_id,
            hours,
        )

    return [run.for_each_batch("proximity", points, process_batch)]
