"""Queries that run the batch jobs in a scratch directory and return their stored output or report."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.analytics.traffic import HOURLY_TRAFFIC_SQL
from skytally.jobs import daily, expiry, reconcile
from skytally.sources import catalog
from skytally.sources.datasets import read_history, read_table, read_tables, table_path
from skytally.sources.flight_table import append_flights, register_flight_table
from skytally.workspace import materialize, create_scratch_folder

_TRACED = ("traced_polls", "traced_lines", "traced_records", "traced_history")


def _get_last_day(spark: SparkSession, data_dir: str) -> date:
    return read_history(spark, data_dir).agg(F.max("day")).first()[0] or date.min


def _prepare_partitioned_history(spark: SparkSession, data_dir: str) -> str:
    table_dir = create_scratch_folder(spark, "flights")
    append_flights(read_history(spark, data_dir), table_dir)
    return table_dir


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 airlines and the 20 longest flights for the latest day in the table."""
    return daily.build_daily_report(
        spark,
        _prepare_partitioned_history(spark, data_dir),
        _get_last_day(spark, data_dir),
    )


def publish_daily_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten answers by day and return their control totals."""
    results_dir = create_scratch_folder(spark, "results")
    daily.publish_daily_answers(
        spark, table_path(data_dir, "flight_history"), data_dir, results_dir
    )
    return daily.compute_control_totals(spark, results_dir)


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboard, ingest the topic records and recompute only the affected days."""
    table_dir = _prepare_partitioned_history(spark, data_dir)
    results_dir = create_scratch_folder(spark, "results")
    daily.refresh_leaderboard(spark, table_dir, results_dir)
    days = daily.refresh_changed_days(
        read_table(spark, data_dir, "topic_records"), table_dir, results_dir
    )
    return daily.read_answer(spark, results_dir, daily.LEADERBOARD).withColumn(
        "refreshed", F.col("day").isin(days)
    )


def catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the flight table in the catalog and run the hourly traffic dashboard's SQL query."""
    table_name = f"flights_{uuid.uuid4().hex}"
    table_dir = create_scratch_folder(spark, "flights")
    register_flight_table(spark, table_name, table_dir)
    append_flights(read_history(spark, data_dir), table_dir)
    try:
        return materialize(spark.sql(HOURLY_TRAFFIC_SQL, args={"table": table_name}))
    finally:
        catalog.drop_external_table(spark, table_name)


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last three days as flight records and return a daily inventory of the table and archive."""
    table_dir = _prepare_partitioned_history(spark, data_dir)
    archive_dir = create_scratch_folder(spark, "archive")
    expiry.expire_old_days(
        spark, table_dir, archive_dir, _get_last_day(spark, data_dir), keep_days=3
    )
    return expiry.build_daily_inventory(spark, table_dir, archive_dir)


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each traced poll's rows in the dumps, snapshots, topic and table, with losses and duplicates per stage."""
    polls_df, lines_df, records_df, positions_df = read_tables(
        spark, data_dir, *_TRACED
    )
    json_lines_df = lines_df.filter(F.col("file_name").endswith(".json"))
    return reconcile.reconcile_stages(
        polls_df,
        json_lines_df,
        records_df,
        positions_df,
        f"{create_scratch_folder(spark, 'audit')}/reports",
    )
