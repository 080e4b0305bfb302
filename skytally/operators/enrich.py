"""Enrich flights with airlines, airports, continents and manufacturers. Lookups never add or drop rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.markers import NO_CODE, NOT_FOUND, case_insensitive_key
from skytally.operators.listings import (
    get_current_airlines,
    get_current_airports,
    get_current_entries,
)
from skytally.operators.lookup import lookup
from skytally.schemas import AIRPORT_ROLES, SNAPSHOT_RECORD


def join_airline(
    flights: DataFrame, airlines: DataFrame, legacy: bool = False
) -> DataFrame:
    """Add ``airline_name`` by ICAO code, falling back to IATA code, and record the match type in ``matched_by``.

    `legacy` reproduces the behaviour of older collectors, which matched the IATA code against ICAO codes
    and skipped the lookup when the ICAO code was marked as missing.
    """
    airlines_by_icao = get_current_airlines(airlines, "icao")
    iata_key = F.col("airline_iata")
    if legacy:
        airlines_by_iata = airlines_by_icao
        iata_key = F.when(~F.col("airline_icao").eqNullSafe(NO_CODE), iata_key)
    else:
        airlines_by_iata = get_current_airlines(airlines, "iata")
    joined = lookup(
        lookup(flights, F.col("airline_icao"), airlines_by_icao, "_by_icao"),
        iata_key,
        airlines_by_iata,
        "_by_iata",
    )
    has_icao = F.col("_by_icao").isNotNull()
    has_iata = F.col("_by_iata").isNotNull()
    airline_name = (
        F.when(has_icao, F.col("_by_icao.name"))
        .when(has_iata, F.col("_by_iata.name"))
        .otherwise(NOT_FOUND)
    )
    matched_by = F.when(has_icao, "icao").when(has_iata, "iata").otherwise("none")
    return joined.withColumns(
        {"airline_name": airline_name, "matched_by": matched_by}
    ).drop("_by_icao", "_by_iata")


def join_airport(flights: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    """Add the struct ``<role>_airport``, null for an unmatched code. `role` is origin or destination."""
    return lookup(
        flights,
        F.col(f"{role}_airport_iata"),
        get_current_airports(airports),
        f"{role}_airport",
    )


def enrich_flights(
    polls: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Convert polled flights to snapshot records, keeping ``polled_at``."""
    records = join_airline(polls, airlines).withColumnRenamed("id", "aircraft_id")
    for role in AIRPORT_ROLES:
        records = join_airport(records, airports, role)
        records = records.withColumn(f"{role}_airport_iata", F.col(f"{role}_airport"))
    return records.select("polled_at", *SNAPSHOT_RECORD.names)


def join_continent(
    df: DataFrame, countries: DataFrame, role: str, output_col: str | None = None
) -> DataFrame:
    """Add the continent of the origin or destination airport as `output_col` (default ``<role>_continent``)."""
    lookup_df = countries.select(
        F.col("country").alias("code"), F.col("continent").alias("entry")
    )
    return lookup(
        df,
        F.col(f"{role}_airport_country"),
        lookup_df,
        output_col or f"{role}_continent",
    )


def join_manufacturer(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``manufacturer`` using a case-insensitive join on the aircraft model code."""
    lookup_df = get_current_entries(
        models, case_insensitive_key("aircraft_code"), F.col("manufacturer")
    )
    return lookup(df, F.lower("aircraft_code"), lookup_df, "manufacturer")


def join_airline_country(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_country``, the country of registration, using a case-insensitive join on the ICAO code."""
    lookup_df = get_current_entries(
        airlines, case_insensitive_key("icao"), F.col("country")
    )
    return lookup(df, F.lower("airline_icao"), lookup_df, "airline_country")


def join_fleet(df: DataFrame, models: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add both ``manufacturer`` and ``airline_country``."""
    return join_airline_country(join_manufacturer(df, models), airlines)
