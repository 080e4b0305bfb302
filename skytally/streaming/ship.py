"""Snapshot shipper: publish each line of new snapshot files to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.envelopes import wrap_in_envelopes
from skytally.sources import folders
from skytally.sources.snapshots import read_snapshot_lines
from skytally.sources.topic import FolderTopic, Topic
from skytally.streaming.runs import Run, get_batch_name

# Maximum line size accepted by the broker.
MAX_LINE_BYTES = 1_000_000


def ship_snapshots(
    spark: SparkSession,
    snapshot_folder: str,
    topic: Topic,
    oversized: str | None,
    run: Run,
    max_line_bytes: int = MAX_LINE_BYTES,
) -> list[StreamingQuery]:
    """Wrap every line in an envelope and publish it, including malformed lines.

    Lines over `max_line_bytes` are instead written untruncated to the dead-letter folder `oversized`.
    If `oversized` is None, no size limit is applied.
    """
    if isinstance(topic, FolderTopic):
        folders.mkdirs(spark, topic.folder)
    is_within_limit = F.octet_length("line") <= max_line_bytes

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(batch_df, batch_id)
        if oversized is None:
            topic.publish(wrap_in_envelopes(batch_df), batch_id, batch_name)
            return
        batch_df.persist()
        try:
            topic.publish(
                wrap_in_envelopes(batch_df.filter(is_within_limit)),
                batch_id,
                batch_name,
            )
            if not batch_df.filter(~is_within_limit).isEmpty():
                folders.write_once(
                    batch_df.filter(~is_within_limit).write.format("parquet"),
                    spark,
                    f"{oversized}/batch={batch_name}",
                )
        finally:
            batch_df.unpersist()

    return [
        run.for_each_batch(
            "ship",
            read_snapshot_lines(spark, snapshot_folder, streaming=True),
            process_batch,
        )
    ]
