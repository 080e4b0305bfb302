"""A pair of Bloom filters for detecting values that may be duplicated.

The first filter holds the bits set at least once, the second those set at least twice. Independently built pairs
merge losslessly: a bit is set twice if it is in either pair's second filter or in both first filters. All bits of a
value fall in one 64-bit word, and the words are sharded, so the filters form a table that scales with the data.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import run_bounds
from skytally.llm.frames import store

# These settings give a false positive rate of about 0.5%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 4
SHARD_WORDS = 256
BROADCAST_BYTES = 64 * 2**20
_BATCHES_PER_PARTIAL = 16


def find_duplicate_candidates(
    df: DataFrame, column: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the rows whose `column` value may be duplicated: all true duplicates and a few false positives.

    `df` should be materialized, as it is read three times. The seen-twice filter is broadcast if it fits within
    `broadcast_bytes`. Otherwise, the rows are shuffled by filter shard.
    """
    n_shards = max(1, math.ceil(df.count() / (VALUES_PER_WORD * SHARD_WORDS)))
    word_index = F.pmod(
        F.xxhash64(F.lit("word"), column), F.lit(n_shards * SHARD_WORDS)
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({column}), {6 * n}) & 63))"
        for n in range(BITS_PER_VALUE)
    )
    mask = F.expr(" | ".join(bit_exprs))

    filter_entries = df.select(word_index.alias("word"), mask.alias("once"))
    partial_filters = filter_entries.mapInArrow(
        _build_partial_filters, "word long, once long, twice long"
    )
    by_shard = partial_filters.withColumn(
        "shard", F.floor(F.col("word") / SHARD_WORDS)
    ).groupBy("shard")
    seen_twice = store(
        by_shard.applyInArrow(
            _merge_shard, "filter_shard long, filter_words array<long>"
        )
    )

    if n_shards * SHARD_WORDS * 8 <= broadcast_bytes:
        seen_twice = F.broadcast(seen_twice)
    in_shard = F.col("filter_shard") == F.floor(word_index / SHARD_WORDS)
    all_bits_set = (
        F.col("filter_words")[(word_index % SHARD_WORDS).cast("int")].bitwiseAND(mask)
        == mask
    )
    return df.join(seen_twice, in_shard & all_bits_set, "left_semi")


def merge_filter_words(
    word_indices: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the entries of sparse filter pairs into one entry per word."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    stride = 1
    while len(
        targets := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])
        + stride
    ):
        seen_twice[targets] |= (
            seen_twice[targets - stride]
            | seen_once[targets] & seen_once[targets - stride]
        )
        seen_once[targets] |= seen_once[targets - stride]
        stride *= 2
    last_in_run = run_bounds(word_indices)[1:] - 1
    return word_indices[last_in_run], seen_once[last_in_run], seen_twice[last_in_run]


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sparse partial filters containing only nonzero words. A hot key yields one entry per partial filter."""
    for batch_group in batched(batches, _BATCHES_PER_PARTIAL):
        word_indices, seen_once = (
            column.to_numpy() for column in pa.concat_batches(batch_group).columns
        )
        yield pa.record_batch(
            list(merge_filter_words(word_indices, seen_once, np.zeros_like(seen_once))),
            ["word", "once", "twice"],
        )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen_once, seen_twice = np.zeros((2, SHARD_WORDS), np.int64)
    for batch in batches:
        word_indices, batch_once, batch_twice = merge_filter_words(
            *(batch[name].to_numpy() for name in ("word", "once", "twice"))
        )
        local_indices = word_indices % SHARD_WORDS
        seen_twice[local_indices] |= batch_twice | batch_once & seen_once[local_indices]
        seen_once[local_indices] |= batch_once
    yield pa.record_batch(
        {"filter_shard": [key[0].as_py()], "filter_words": [seen_twice]}
    )
