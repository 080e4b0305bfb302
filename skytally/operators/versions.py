"""Airport version history (SCD Type 2) and as-of joins.

In `fetches_df`, each distinct ``fetched_at`` identifies one complete airport listing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.operators.listings import get_current_airports
from skytally.operators.lookup import lookup
from skytally.operators.ordered import join_as_of, time_slice, with_neighbours
from skytally.schemas import AIRPORT_ROLES
from skytally.workspace import materialize

TRACKED_COLUMNS = ("name", "icao", "lat", "lon", "country", "alt")
VERSION_SCHEMA = (
    "iata string, version int, name string, icao string, lat double, lon double, country string, "
    "alt bigint, valid_from timestamp, valid_to timestamp"
)


def merge_listings(versions_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Merge new listings into `versions_df`. They must all be later than the listings already merged.

    A version stays open while consecutive listings contain its code with unchanged attributes. Any number
    of listings can be merged in one pass, with the same result as merging them sequentially.
    """
    changes_df = _changes(versions_df.filter(F.isnull("valid_to")), fetches_df)
    updates_df = changes_df.select(
        "iata",
        "details.*",
        F.col("at").alias("valid_from"),
        all_not_null("details").alias("listed"),
    )
    # Each IATA code has at most one row per listing, and only for listings in which it changed.
    timeline_df = versions_df.withColumn("listed", F.lit(True)).unionByName(
        updates_df, allowMissingColumns=True
    )
    version_window = Window.partitionBy("iata").orderBy("valid_from")
    versioned_df = timeline_df.withColumns(
        {
            "version": F.count_if("listed").over(version_window).cast("int"),
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(version_window)
            ),
        }
    )
    return versioned_df.filter("listed").drop("listed")


def _changes(open_versions_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Return (iata, at, details) for each change between consecutive listings. Deletions have null ``details``."""
    fetch_times_df = fetches_df.select("fetched_at").distinct()
    lagged_df = with_neighbours(
        fetch_times_df, [], "fetched_at", time_slice(F.unix_seconds("fetched_at"))
    )
    # Open versions precede the first listing with a null fetch time; the struct makes the join key null-safe.
    next_fetch_df = materialize(
        lagged_df.select(
            F.struct("previous.fetched_at").alias("code"),
            F.col("fetched_at").alias("entry"),
        )
    )
    airports_df = get_current_airports(fetches_df, "fetched_at").select(
        "fetched_at", "entry.*"
    )
    current_df = airports_df.select(
        "iata",
        F.col("fetched_at").alias("at"),
        F.struct(*TRACKED_COLUMNS).alias("details"),
    )
    history_df = airports_df.unionByName(
        open_versions_df.select("iata", *TRACKED_COLUMNS), allowMissingColumns=True
    )
    previous_df = lookup(
        history_df, F.struct("fetched_at"), next_fetch_df, "at"
    ).filter(all_not_null("at"))

    combined_df = current_df.unionByName(
        previous_df.select("iata", "at", F.struct(*TRACKED_COLUMNS).alias("before")),
        allowMissingColumns=True,
    )
    comparison_df = combined_df.groupBy("iata", "at").agg(
        F.max("details").alias("details"), F.max("before").alias("before")
    )
    return comparison_df.filter(~F.col("details").eqNullSafe(F.col("before"))).drop(
        "before"
    )


def join_airports_as_of(
    polls_df: DataFrame, fetches_df: DataFrame, roles: Sequence[str] = AIRPORT_ROLES
) -> DataFrame:
    """Add ``listing_at``, the latest fetch time at or before each poll, and the airports from that listing.

    The as-of join runs on distinct poll times only; flight rows need one lookup for the listing and one per role.
    """
    listings_df = fetches_df.select(
        F.col("fetched_at").alias("code"), F.col("fetched_at").alias("entry")
    ).distinct()
    poll_times_df = (
        polls_df.select(F.col("polled_at").alias("code"))
        .filter(all_not_null("code"))
        .distinct()
    )
    as_of_df = join_as_of(
        poll_times_df,
        listings_df,
        [],
        "code",
        time_slice(F.unix_seconds("code")),
        "entry",
    )
    enriched_df = lookup(
        polls_df, F.col("polled_at"), materialize(as_of_df), "listing_at"
    )

    airports_df = get_current_airports(fetches_df, "fetched_at").withColumn(
        "code", F.struct("fetched_at", "code")
    )
    for role in roles:
        join_key = F.struct(
            F.col("listing_at").alias("fetched_at"),
            F.col(f"{role}_airport_iata").alias("code"),
        )
        enriched_df = lookup(enriched_df, join_key, airports_df, f"{role}_airport")
    return enriched_df
