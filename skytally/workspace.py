"""Scratch space on the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skytally.sources import folders

_scoped_resources: ContextVar[list] = ContextVar("made_in_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage. It is deleted when the application or `scratch_scope` exits."""
    folder = f"{get_checkpoint_root(spark)}/skytally-{purpose}-{uuid.uuid4().hex}"
    file_system, path = folders.get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _scoped_resources.get([]).append((file_system, path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    resources: list = []
    token = _scoped_resources.set(resources)
    try:
        yield
    finally:
        _scoped_resources.reset(token)
        for file_system, path in resources:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to Parquet.

    Unlike an RDD checkpoint, a Parquet table is compressed, supports column pruning and gives the
    optimizer accurate size statistics for choosing downstream join strategies.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
