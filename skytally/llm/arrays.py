"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts`, and offsets such that text i is ``data[offsets[i]:offsets[i + 1]]``."""
    binary_texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of `texts`, each covering at most `target_bytes` plus one text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return [
        slice(start, stop)
        for start, stop in pairwise(run_bounds(starts // target_bytes).tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` by ``text`` size, so that working memory does not depend on the session's Arrow batch size."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in chunk_slices(batch["text"], target_bytes)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``group`` into batches of about `target_bytes`, without splitting any group."""
    buffered, buffered_bytes, last_group = [], 0, None
    for batch in filter(len, batches):
        groups = batch["group"].to_numpy()
        avg_row_bytes = batch.nbytes / len(batch)
        group_starts = run_bounds(groups)[int(groups[0] == last_group) : -1]
        offset = 0
        while (
            split_index := np.searchsorted(
                group_starts, offset + (target_bytes - buffered_bytes) / avg_row_bytes
            )
        ) < len(group_starts):
            yield pa.concat_batches(
                [*buffered, batch[offset : group_starts[split_index]]]
            )
            buffered = []
            buffered_bytes = 0
            offset = group_starts[split_index]
        buffered.append(batch[offset:])
        buffered_bytes += (len(batch) - offset) * avg_row_bytes
        last_group = groups[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_to_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by start. If `touching` is true, also merge adjacent spans."""
    max_stops = np.maximum.accumulate(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_stops[:-1] + touching
    return starts[is_boundary[:-1]], max_stops[is_boundary[1:]]


def bisect(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run vectorized binary searches, returning for each the first position in [low, high) not before its target.

    ``is_before(search_indices, positions)`` is called only for the searches that have not yet converged.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        before_target = is_before(active, mid)
        low[active[before_target]] = mid[before_target] + 1
        high[active[~before_target]] = mid[~before_target]
        active = active[low[active] < high[active]]
    return low
