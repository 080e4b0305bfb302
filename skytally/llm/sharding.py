"""Split documents into shards of nearly equal byte size with a histogram sort, using only built-in functions.

The sort key is a hash of the text followed by a hash of the id, which randomizes the corpus order and keeps
duplicate texts adjacent. Histograms over the keys give the exact byte count below each candidate boundary, and are
refined wherever a splitter is still too far from its target. The full documents are shuffled only once, at the end.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, groupby
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.frames import store, text_or_empty, unique_column_name
from skytally.workspace import scratch_scope

PROBE_DIGITS = 2
MAX_SHARDS = 4096
MAX_CELL_DIGITS = 4
_RANGES_SCHEMA = "array<struct<cell: string, first: string, last: string, shard: int, first_slot: long>>"


class HistogramBin(NamedTuple):
    """Statistics for the rows that share a key prefix: minimum key, maximum key, total bytes and row count."""

    first: str
    last: str
    size: int
    rows: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, cell_digits: int = 3
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` (0-based position within the shard) to `docs`.

    Each splitter is within `tolerance` times the mean shard size of its target, or as close as document boundaries
    allow. Duplicate texts go to the same shard unless that would exceed the tolerance; then they are split by id.

    The shuffle partitions by about 16 ** `cell_digits` key ranges, whose starting slots are known from the
    histogram, so no task sorts a whole shard. The number of collected bins and broadcast ranges is bounded by
    `n_shards` and `cell_digits`, regardless of corpus size.

    A null text has size 1. Rows with the same id and text, including null ids, get consecutive slots in one shard.
    If there are fewer documents than shards, some shards are empty.
    """
    if not (1 <= n_shards <= MAX_SHARDS and 1 <= cell_digits <= MAX_CELL_DIGITS):
        raise ValueError(
            f"Use 1 to {MAX_SHARDS} shards and 1 to {MAX_CELL_DIGITS} cell digits."
        )
    size = F.octet_length(text_or_empty()).cast("long") + 1
    with scratch_scope():
        keys = store(docs.select(_sort_key().alias("key"), size.alias("size")))
        bins = sorted(_build_histogram(keys, F.substring("key", 1, cell_digits)))
        # Well above the expected row count per cell, so only heavily duplicated texts exceed it.
        max_range_rows = 64 + 4 * sum(b.rows for b in bins) / 16**cell_digits
        bins, splitters = _find_splitters(keys, bins, n_shards, tolerance)
        while oversized_bins := {
            b for b in bins if b.rows > max_range_rows and b.first != b.last
        }:
            bins = _refine_bins(keys, bins, oversized_bins)

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "place")
    ranges = _build_range_table(
        docs.sparkSession, bins, splitters, cell_digits, max_range_rows
    ).toDF(range_col)
    cell, first, last, shard, first_slot = (
        F.col(range_col)[n] for n in ("cell", "first", "last", "shard", "first_slot")
    )
    in_range = (F.substring(key_col, 1, cell_digits) == cell) & F.col(key_col).between(
        first, last
    )
    joined = (
        docs.withColumn(key_col, _sort_key())
        .join(F.broadcast(ranges), in_range)
        .withColumn("size", size)
    )
    slot = (
        first_slot + F.row_number().over(Window.partitionBy(first).orderBy(key_col)) - 1
    )
    return joined.withColumns({"shard": shard, "slot": slot}).drop(key_col, range_col)


def write_shards(docs: DataFrame, folder: str, n_shards: int) -> None:
    """Write `docs` as Parquet to a new `folder`, with one ``shard=<n>`` partition directory per shard."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def _sort_key() -> Column:
    return F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(column)), 16, "0")
            for column in (text_or_empty(), F.col("doc_id"))
        )
    )


def _build_histogram(keys: DataFrame, key_prefix: Column) -> list[HistogramBin]:
    prefixed_keys = keys.withColumn("probe", key_prefix).filter(
        F.col("probe").isNotNull()
    )
    bin_stats = prefixed_keys.groupBy("probe").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return [HistogramBin(*row[1:]) for row in bin_stats.collect()]


def _find_splitters(
    keys: DataFrame, bins: list[HistogramBin], n_shards: int, tolerance: float
) -> tuple[list[HistogramBin], list[str]]:
    """Return the sorted `bins`, refined as needed, and the start key of every shard after the first."""
    target_size = sum(b.size for b in bins) / n_shards
    while bins:
        byte_offsets = [0, *accumulate(b.size for b in bins)]
        edges, coarse_bins = [], set()
        for shard in range(1, n_shards):
            bin_idx = bisect_right(byte_offsets, shard * target_size) - 1
            error, edge = min(
                (abs(byte_offsets[edge] - shard * target_size), edge)
                for edge in (bin_idx, bin_idx + 1)
            )
            edges.append(edge)
            if (
                error > tolerance * target_size
                and bins[bin_idx].first != bins[bin_idx].last
            ):
                coarse_bins.add(bins[bin_idx])
        if not coarse_bins:
            return bins, [bins[edge].first for edge in edges if edge < len(bins)]
        bins = _refine_bins(keys, bins, coarse_bins)
    return [], []


def _refine_bins(
    keys: DataFrame, bins: list[HistogramBin], coarse_bins: set[HistogramBin]
) -> list[HistogramBin]:
    """Return `bins` with each of `coarse_bins` split by a key prefix longer than its keys' common prefix."""
    common_prefixes = sorted(
        (commonprefix([b.first, b.last]) for b in coarse_bins), key=len
    )
    prefix_exprs = (
        F.when(
            F.substring("key", 1, digits).isin(*prefixes),
            F.substring("key", 1, digits + PROBE_DIGITS),
        )
        for digits, prefixes in groupby(common_prefixes, len)
    )
    return sorted(
        [*(set(bins) - coarse_bins), *_build_histogram(keys, F.coalesce(*prefix_exprs))]
    )


def _build_range_table(
    spark: SparkSession,
    bins: Sequence[HistogramBin],
    splitters: Sequence[str],
    cell_digits: int,
    max_range_rows: float,
) -> DataFrame:
    """Merge consecutive bins of the same cell and shard into key ranges, each with its starting slot."""
    ranges = []
    next_slots = [0] * (len(splitters) + 1)
    previous = None
    for b in bins:
        cell = b.first[:cell_digits]
        shard = bisect_right(splitters, b.first)
        if (cell, shard) != previous or next_slots[shard] + b.rows - ranges[-1][
            "first_slot"
        ] > max_range_rows:
            ranges.append(
                {
                    "cell": cell,
                    "first": b.first,
                    "shard": shard,
                    "first_slot": next_slots[shard],
                }
            )
        ranges[-1]["last"] = b.last
        next_slots[shard] += b.rows
        previous = cell, shard
    return spark.range(1, numPartitions=1).select(
        F.explode(F.from_json(F.lit(json.dumps(ranges)), _RANGES_SCHEMA))
    )
