"""Dimension tables and flight enrichment joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.jobs.airport_history import merge_airport_listings, read_airport_history
from skytally.operators import enrich, listings, versions
from skytally.operators.records import flatten_airports
from skytally.sources.datasets import read_history, read_table, read_tables
from skytally.streaming.replay import split_by_range
from skytally.workspace import create_scratch_folder


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current airport record for each IATA code."""
    return listings.get_current_airports(
        read_table(spark, data_dir, "airports")
    ).select("entry.*")


def dim_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current airline record for each ICAO code."""
    return listings.get_current_airlines(
        read_table(spark, data_dir, "airlines")
    ).select("entry.*")


def join_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each polled flight with its airline name."""
    enriched_df = enrich.join_airline(
        *read_tables(spark, data_dir, "flight_polls", "airlines")
    )
    return enriched_df.select(
        "polled_at",
        F.col("id").alias("aircraft_id"),
        "airline_icao",
        "airline_iata",
        "airline_name",
    )


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each polled flight with its airline, origin and destination, without writing snapshots."""
    tables = read_tables(spark, data_dir, "flight_polls", "airlines", "airports")
    return flatten_airports(enrich.enrich_flights(*tables))


def join_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add origin and destination continents to each stored position and flag same-continent flights."""
    positions_df, countries_df = read_tables(
        spark, data_dir, "flight_history", "countries"
    )
    df = positions_df.select(
        "aircraft_id", "time", "origin_airport_country", "destination_airport_country"
    )
    for role in ("origin", "destination"):
        df = enrich.join_continent(df, countries_df, role)
    return df.withColumn(
        "regional", F.col("origin_continent") == F.col("destination_continent")
    )


def join_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored position with its aircraft manufacturer and airline country."""
    positions_df = read_history(spark, data_dir).select(
        "aircraft_id", "time", "aircraft_code", "airline_icao"
    )
    return enrich.join_fleet(
        positions_df, *read_tables(spark, data_dir, "aircraft_models", "airlines")
    )


def airport_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched airport listings in chronological order into an SCD Type 2 history table."""
    history_dir = create_scratch_folder(spark, "airports")
    for batch_df in split_by_range(
        read_table(spark, data_dir, "airport_fetches"), F.unix_micros("fetched_at")
    ):
        merge_airport_listings(batch_df, history_dir)
    return read_airport_history(spark, history_dir)


def enrich_as_of_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each polled flight with airport attributes using an as-of join on poll time."""
    enriched_df = versions.join_airports_as_of(
        *read_tables(spark, data_dir, "flight_polls", "airport_fetches")
    )
    attribute_columns = (
        F.col(f"{role}_airport")[field].alias(f"{role}_{field}")
        for role in ("origin", "destination")
        for field in ("name", "alt")
    )
    iata_columns = ("origin_airport_iata", "destination_airport_iata")
    return enriched_df.select(
        F.col("id").alias("aircraft_id"),
        "polled_at",
        *iata_columns,
        "listing_at",
        *attribute_columns,
    )
