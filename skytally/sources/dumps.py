"""Raw tracking service responses, stored as JSON Lines in one subfolder per dump type."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.sources.folders import create_file_stream_reader

DUMP_SCHEMAS = {
    "flights": schemas.POLLS,
    "airlines": schemas.AIRLINES,
    "airports": schemas.AIRPORTS,
    "airport_fetches": schemas.AIRPORT_FETCHES,
}


def read_dump(
    spark: SparkSession, folder: str, dump_type: str, streaming: bool = False
) -> DataFrame:
    """Read the dumps of `dump_type` (a key of `DUMP_SCHEMAS`) under `folder`.

    Malformed records fail the read, because skipping reference data would silently enrich flights incorrectly.
    """
    reader = create_file_stream_reader(spark) if streaming else spark.read
    return reader.schema(DUMP_SCHEMAS[dump_type]).json(
        f"{folder}/{dump_type}", mode="FAILFAST"
    )
