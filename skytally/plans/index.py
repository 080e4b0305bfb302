"""Registry of named queries used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import (
    batch,
    learned,
    live,
    lookups,
    network,
    parsing,
    quality,
    questions,
    spatial,
    traffic,
    trajectories,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        questions,
        batch,
        parsing,
        lookups,
        quality,
        trajectories,
        spatial,
        traffic,
        network,
        live,
        learned,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
