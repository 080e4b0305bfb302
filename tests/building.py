"""Build small test tables from dictionaries. Omitted columns default to null."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skytally.schemas import TABLES

# 2022-10-29 12:00 UTC, which is 14:00 in Paris.
NOON = 1_667_044_800
# The length of one degree of longitude at the equator.
KM_PER_DEGREE = 111.31709969219834


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_dump(
    dumps: Path, dataset: str, rows: Iterable[Mapping], name: str = "dump"
) -> None:
    """Write or overwrite one JSON dump of flights, airlines or airports."""
    (dumps / dataset).mkdir(parents=True, exist_ok=True)
    lines = (json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    (dumps / dataset / f"{name}.json").write_text("".join(lines))


def list_data_files(folder: Path) -> set[Path]:
    """List the part files under `folder`. Spark never reuses file names, so an unchanged set means no rewrites."""
    return set(folder.rglob("part-*"))


def position(
    aircraft_id: str | None,
    time: int | None,
    lat: float | None = 0.0,
    lon: float | None = 0.0,
    **overrides,
):
    """Build a flight-table row with calendar columns derived from `time`."""
    row = {
        "aircraft_id": aircraft_id,
        "time": time,
        "current_lat": lat,
        "current_lon": lon,
        "on_ground": False,
    }
    if time is not None:
        local_time = datetime.fromtimestamp(time, ZoneInfo("Europe/Paris"))
        row |= {
            "day": local_time.date(),
            "hour": local_time.hour,
            "quarter": local_time.minute // 15 * 15,
            "minute": local_time.minute,
        }
    return row | overrides


def route(origin: Mapping | str | None, destination: Mapping | str | None) -> dict:
    """Build the airport columns of a flight-table row from airport records or IATA codes."""
    endpoints = {"origin": origin, "destination": destination}
    airports = {
        role: {"iata": airport} if isinstance(airport, str) else airport or {}
        for role, airport in endpoints.items()
    }
    return {
        f"{role}_airport_{name}": value
        for role, airport in airports.items()
        for name, value in airport.items()
    }


def make_poll(
    flight_id: str | None, time: int | None, poll_time: float | None = None, **overrides
):
    """Build a poll row for an airborne flight. `poll_time` defaults to the report time."""
    row = {
        "id": flight_id,
        "time": time,
        "latitude": 0.0,
        "longitude": 0.0,
        "on_ground": 0,
    }
    return (
        row
        | {"polled_at": to_utc_datetime(time if poll_time is None else poll_time)}
        | overrides
    )


def record(offset: int, message: Mapping | str, arrival_time: float = NOON):
    """Build a topic record that wraps `message` in a JSON envelope."""
    envelope = {"message": message if isinstance(message, str) else json.dumps(message)}
    return {
        "record_offset": offset,
        "value": json.dumps(envelope).encode(),
        "timestamp": to_utc_datetime(arrival_time),
    }
