"""Exact substring deduplication: remove every long byte string repeated in a corpus, using sparse suffix arrays.

A *window* is a substring of the minimum length. Each window has a content-defined *anchor* near its start (its
minimizer, the position with the smallest hash), so identical windows have the same anchor offset, and about a
hundred adjacent windows share one anchor. Only the suffixes starting at anchors are sorted:

1. Anchors are bucketed by the bytes that follow them. An anchor alone in its bucket cannot be part of a repeat,
   which filters out most of the corpus before any text is shuffled.
2. The remaining anchors are shuffled with their *context*, the bytes of their windows. A task sorts the suffixes
   and the reversed prefixes of each bucket to compute how far matches extend in both directions.
3. A hot bucket is salted and sorted in parts. Its deduplicated contexts then go through the same steps with
   denser anchors, whose bucket keys cover more bytes and therefore give smaller buckets.

Repeated passages of a given word count are found the same way, after encoding each word as a fixed-width code.

The documents are shuffled only once, into a bucketed table. Both searches read their contexts from that table, and
their results are joined back to it.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    merge_spans,
    sizes_to_offsets,
    positions_to_item_indices,
    run_bounds,
    text_bytes,
)
from skytally.llm.frames import (
    ROW_KEY_SCHEMA,
    map_chunks,
    map_groups,
    row_key,
    store,
    materialize_bucketed,
    stored_alone,
    make_text_udf,
    unique_column_name,
    utf8,
    join_findings,
)
from skytally.llm.suffix_sort import sort_suffixes
from skytally.llm.words import NOT_SPACE, hash_strings, split_words
from skytally.sizing import prepare_for_skew_join

# Number of leading positions in a window that are anchor candidates, per pass. Later passes use 1.
ANCHOR_CHOICES = (256, 16)
BUCKET_ROWS = 1024
SEGMENT_BYTES = 2**19
_GRAM_BYTES = 8
_CODE_BYTES = 5
_REMAINDER_SCHEMA = (
    "struct<removed_spans: array<struct<start: long, stop: long>>, kept_bytes: binary>"
)
_PASSAGES_SCHEMA = "array<struct<start: long, stop: long, n_words: long>>"

# Joins the full ``text`` onto a DataFrame that is unique by ``row``.
TextFetcher = Callable[[DataFrame], DataFrame]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = BUCKET_ROWS,
    segment_bytes: int = SEGMENT_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges, as start and stop) and the remaining ``kept_bytes`` to `docs`.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs at another position, in any
    document, including overlapping occurrences. All occurrences are removed. A span boundary may fall inside a
    character, so ``kept_bytes`` is binary. `bucket_rows` and `segment_bytes` limit the work per sort and per scan
    and do not affect the result.

    That rule can miss a copied passage with short words or different whitespace. Setting `passage_words` also adds
    ``repeated_passages`` (start and stop as byte offsets into the input, and n_words): the maximal ranges covered by
    repeated sequences of that many words. This requires a second search and does not affect what is removed. Words
    are split on ASCII whitespace and compared by 40-bit hashes, so there are no false negatives, and one in 10**12
    pairs of different words collides.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats, and ids may be null.
    All columns of `docs` are materialized as Parquet, so drop unneeded columns first.
    """
    if min_bytes < 1 or bucket_rows < 4:
        raise ValueError("min_bytes must be at least 1 and bucket_rows at least 4.")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1.")
    remove_udf = make_text_udf(_remove_spans, _REMAINDER_SCHEMA)
    locate_udf = make_text_udf(_word_runs_to_byte_spans, _PASSAGES_SCHEMA)
    texts = docs.select(row_key(), utf8())
    key_col = unique_column_name(docs, "row")
    bucketed = materialize_bucketed(docs.withColumn(key_col, row_key()), key_col)

    def fetch_texts(df: DataFrame) -> DataFrame:
        return bucketed.select(F.col(key_col).alias("row"), utf8()).join(df, "row")

    spans = _find_repeated_spans(
        texts, fetch_texts, min_bytes, bucket_rows, segment_bytes
    )
    if passage_words is None:
        return join_findings(
            bucketed,
            spans,
            lambda findings: remove_udf(utf8(), findings["spans"]),
            key_col,
        )

    def build_result(findings: Column) -> Column:
        return remove_udf(utf8(), findings["spans"]).withField(
            "repeated_passages", locate_udf(utf8(), findings["runs"])
        )

    runs = _find_repeated_word_runs(
        texts, fetch_texts, passage_words, bucket_rows, segment_bytes
    )
    return join_findings(
        bucketed, spans.join(runs, "row", "full"), build_result, key_col
    )


def _find_repeated_word_runs(
    texts: DataFrame,
    fetch: TextFetcher,
    min_words: int,
    bucket_rows: int,
    segment_bytes: int,
) -> DataFrame:
    """Return (row, runs) for texts with repeats. Runs are word index ranges, sorted but possibly overlapping."""

    def to_word_range(span: Column) -> Column:
        # Round inward, since a span may partially overlap the codes of adjacent words.
        start = F.ceil(span["start"] / _CODE_BYTES)
        stop = F.floor(span["stop"] / _CODE_BYTES)
        return F.struct(start.alias("start"), stop.alias("stop"))

    def encode(df: DataFrame) -> DataFrame:
        return map_chunks(df, _encode_words, df.schema.simpleString(), segment_bytes)

    min_bytes = min_words * _CODE_BYTES
    spans = _find_repeated_spans(
        encode(texts),
        lambda df: encode(fetch(df)),
        min_bytes,
        bucket_rows,
        segment_bytes,
    )
    runs = F.filter(
        F.transform("spans", to_word_range), lambda run: run["start"] < run["stop"]
    )
    return spans.select("row", runs.alias("runs"))


@stored_alone
def _find_repeated_spans(
    texts: DataFrame,
    fetch: TextFetcher,
    min_bytes: int,
    bucket_rows: int,
    segment_bytes: int,
) -> DataFrame:
    """Return (row, spans) for texts with repeats. The spans are sorted but may overlap."""
    segments, span_dfs = _split_into_segments(texts, min_bytes, segment_bytes), []
    anchors_agg = F.collect_set(
        F.struct("start", "stop", "anchor", "group", "split")
    ).alias("wanted")
    for choices in chain(ANCHOR_CHOICES, repeat(1)):
        find_anchors = partial(
            _find_anchors,
            min_bytes=min_bytes,
            choices=min(choices, max(1, min_bytes * 2 // 3)),
        )
        anchor_schema = (
            f"{ROW_KEY_SCHEMA}, base int, start int, stop int, anchor int, bucket long"
        )
        anchors = store(
            map_chunks(segments, find_anchors, anchor_schema, segment_bytes)
        )
        candidates = _find_candidate_anchors(
            anchors.filter(F.col("bucket").isNotNull()), bucket_rows
        )
        # The first pass extracts contexts from the documents; later passes use the few remaining segments.
        if not span_dfs:
            source_texts = fetch(
                materialize_bucketed(candidates.groupBy("row").agg(anchors_agg), "row")
            ).withColumn("base", F.lit(0))
        else:
            source_texts = segments.join(
                store(candidates.groupBy("row", "base").agg(anchors_agg)),
                ["row", "base"],
            )
        match = partial(_match_contexts, min_bytes=min_bytes)
        matched = store(
            map_groups(
                _extract_contexts(source_texts),
                match,
                f"{ROW_KEY_SCHEMA}, start int, stop int, text binary",
            )
        )

        span_dfs += [
            anchors.filter(F.col("bucket").isNull()),
            matched.filter(F.col("text").isNull()),
        ]
        segments = matched.filter(F.col("text").isNotNull()).select(
            "row", F.col("start").alias("base"), "text"
        )
        if segments.isEmpty():
            break
    spans = reduce(
        DataFrame.union,
        (df.select("row", F.struct("start", "stop").alias("span")) for df in span_dfs),
    )
    return spans.groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def _split_into_segments(
    texts: DataFrame, min_bytes: int, segment_bytes: int
) -> DataFrame:
    """Split texts into bounded (row, base, text) segments that overlap so that each window is in exactly one."""
    texts = texts.filter(F.length("text") >= min_bytes)
    base_offsets = F.explode(
        F.sequence(F.lit(0), F.length("text") - min_bytes, F.lit(segment_bytes))
    )
    segment = F.substring("text", F.col("base") + 1, segment_bytes + min_bytes - 1)
    return texts.withColumn("base", base_offsets).select(
        "row", "base", segment.alias("text")
    )


def _find_candidate_anchors(anchors: DataFrame, bucket_rows: int) -> DataFrame:
    """Return anchors that share a bucket, with the salted bucket key as ``group`` and a ``split`` flag for hot buckets."""
    bucket_counts = anchors.groupBy("bucket").count().filter(F.col("count") > 1)
    part_counts = bucket_counts.select(
        "bucket", F.ceil(F.col("count") / bucket_rows).alias("parts")
    )
    salt = F.pmod(F.xxhash64("row", "start", "parts"), F.col("parts"))
    group = F.xxhash64("bucket", salt).alias("group")
    is_split = (F.col("parts") > 1).alias("split")
    return anchors.join(prepare_for_skew_join(part_counts, "bucket"), "bucket").select(
        "*", group, is_split
    )


def _extract_contexts(source_texts: DataFrame) -> DataFrame:
    """Explode ``wanted`` into one row per anchor, with its context as ``text``. Input texts start at offset ``base``."""
    context = F.substring(
        "text", F.col("start") - F.col("base") + 1, F.col("stop") - F.col("start")
    )
    return source_texts.select("row", "base", "text", F.inline("wanted")).select(
        "group", "split", "row", "start", "anchor", context.alias("text")
    )


def _encode_words(chunk: pa.RecordBatch) -> dict:
    """Replace each text with the concatenated fixed-width codes of its words. Other columns pass through."""
    words = split_words(chunk["text"], NOT_SPACE, lower=False)
    codes = (
        hash_strings(words.vocabulary)
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_CODE_BYTES]
    )
    raw = codes.take(words.ids, axis=0).tobytes()
    offsets = words.bounds * _CODE_BYTES
    texts = [raw[start:stop] for start, stop in pairwise(offsets.tolist())]
    return dict(zip(chunk.column_names, chunk.columns), text=texts)


def _find_anchors(chunk: pa.RecordBatch, min_bytes: int, choices: int) -> dict:
    """Return one row per distinct context in `chunk`, plus null-bucket rows for contexts duplicated within it.

    Those duplicates are already known repeats. Emitting a single copy prevents bucket skew from periodic text.
    """
    data, offsets = text_bytes(chunk["text"])
    key_bytes = min_bytes - choices + 1
    minimizers = _find_minimizer_positions(data, min(_GRAM_BYTES, key_bytes), choices)
    window_limits = offsets[1:] - min_bytes + 1
    edges = np.sort(
        np.concatenate((run_bounds(minimizers), offsets[:-1], window_limits))
    )
    is_valid = (edges[:-1] < edges[1:]) & (
        edges[:-1] < window_limits[positions_to_item_indices(offsets[:-1], edges[:-1])]
    )
    starts = edges[:-1][is_valid]
    stops = edges[1:][is_valid] - 1 + min_bytes
    anchors = minimizers[starts].astype(np.int64)

    raw = data.tobytes()
    bucket_keys = [
        xxhash.xxh3_64_intdigest(raw[anchor : anchor + key_bytes])
        for anchor in anchors.tolist()
    ]
    seen: dict[bytes, int] = {}
    indexed_spans = enumerate(zip(starts.tolist(), stops.tolist()))
    first_seen_idx = np.array(
        [seen.setdefault(raw[start:stop], i) for i, (start, stop) in indexed_spans]
    )
    counts = np.bincount(first_seen_idx)
    distinct_idx = np.flatnonzero(counts)
    is_duplicate = counts[first_seen_idx] > 1
    repeat_starts, repeat_stops = merge_spans(
        starts[is_duplicate], stops[is_duplicate], touching=False
    )

    starts = np.append(starts[distinct_idx], repeat_starts)
    stops = np.append(stops[distinct_idx], repeat_stops)
    segment_idx = positions_to_item_indices(offsets, starts)
    base_offsets = chunk["base"].to_numpy()[segment_idx]
    doc_shift = base_offsets - offsets[segment_idx]
    buckets = pa.array(np.array(bucket_keys, np.uint64).view(np.int64)[distinct_idx])
    return {
        "row": chunk["row"].take(segment_idx),
        "base": base_offsets,
        "start": starts + doc_shift,
        "stop": stops + doc_shift,
        "anchor": np.append(anchors[distinct_idx], repeat_starts) + doc_shift,
        "bucket": pa.concat_arrays([buckets, pa.nulls(len(repeat_starts), pa.int64())]),
    }


def _find_minimizer_positions(
    data: np.ndarray, gram_bytes: int, choices: int
) -> np.ndarray:
    """For each position, return the leftmost of the next `choices` positions with the smallest `gram_bytes`-gram hash."""
    padded = np.append(data, np.zeros(8, np.uint8))
    packed = np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        2 ** (8 * gram_bytes) - 1
    )
    # Pack the hash into the high 32 bits and the position into the low 32 bits, so one minimum finds both.
    packed *= np.uint64(0x9E3779B97F4A7C15)
    packed &= np.uint64(0xFFFFFFFF00000000)
    packed |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < choices:
        stride = min(width, choices - width)
        packed = np.minimum(packed[:-stride], packed[stride:])
        width += stride
    return packed.astype(np.uint32)


def _match_contexts(batch: pa.RecordBatch, min_bytes: int) -> dict:
    """Return each context's repeated span, if any, plus the distinct contexts of split buckets with their text."""
    data, offsets = text_bytes(batch["text"])
    group_bounds = run_bounds(batch["group"].to_numpy())
    starts = batch["start"].to_numpy()
    anchors = batch["anchor"].to_numpy()
    prefix_lengths = (anchors - starts).astype(np.int64)
    positions = offsets[:-1] + prefix_lengths
    forward = sort_suffixes(data, positions, offsets[1:] - positions, group_bounds)
    backward = sort_suffixes(
        data[::-1], len(data) - positions, prefix_lengths, group_bounds
    )
    left, right = _compute_match_extents(*forward, *backward, min_bytes)

    repeated_idx = np.flatnonzero(right)
    split_idx = np.flatnonzero(batch["split"].to_numpy(zero_copy_only=False))
    # Duplicates have only been matched within a salted group, so deduplicate per group for the next pass.
    dedup_keys = zip(
        *(batch[name].take(split_idx).to_pylist() for name in ("group", "text"))
    )
    distinct_contexts = dict(zip(dedup_keys, split_idx.tolist()))
    next_pass_idx = np.fromiter(distinct_contexts.values(), np.int64)
    return {
        "row": batch["row"].take(np.append(repeated_idx, next_pass_idx)),
        "start": np.append((anchors - left)[repeated_idx], starts[next_pass_idx]),
        "stop": np.append(
            (anchors + right)[repeated_idx], (starts + np.diff(offsets))[next_pass_idx]
        ),
        "text": [None] * len(repeated_idx) + [text for _, text in distinct_contexts],
    }


def _compute_match_extents(
    order: np.ndarray,
    lcp: np.ndarray,
    backward_order: np.ndarray,
    backward_lcp: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least `min_bytes` extend left and right of each anchor, or zeros if there are none.

    Suffixes with a common prefix of `depth` bytes form an LCP (longest common prefix) interval of the suffix array.
    Within it, the match that extends furthest to the left is adjacent in the sort order of the reversed prefixes.
    """
    count = len(order)
    backward_ranks = np.argsort(backward_order)[order]
    backward_lcp = np.append(backward_lcp, 0)
    left, right = np.zeros((2, count), np.int64)
    for depth in np.unique(lcp[lcp >= max(1, min_bytes - backward_lcp.max())]):
        intervals = np.cumsum(lcp < depth)
        is_branching = np.zeros(count + 1, bool)
        is_branching[intervals[lcp == depth]] = True
        is_member = is_branching[intervals]
        interval, rank = np.divmod(
            np.sort(intervals[is_member] * count + backward_ranks[is_member]), count
        )
        adjacent_pairs = np.column_stack((rank[:-1], rank[1:]))[
            interval[:-1] == interval[1:]
        ]
        left_lengths = np.minimum.reduceat(backward_lcp, adjacent_pairs.ravel() + 1)[
            ::2
        ]
        is_match = left_lengths + depth >= min_bytes
        for context_idx in backward_order[adjacent_pairs[is_match].T]:
            left[context_idx] = np.maximum(left[context_idx], left_lengths[is_match])
            right[context_idx] = np.maximum(right[context_idx], depth)
    return left, right


def _remove_spans(texts: pa.Array, span_lists: pa.ListArray) -> list[tuple]:
    all_starts, all_stops = (
        field.to_numpy(zero_copy_only=False) for field in span_lists.flatten().flatten()
    )
    results, offset = [], 0
    for text, count in zip(texts.to_pylist(), span_lists.value_lengths().to_pylist()):
        if not count:
            results.append(([], text))
            continue
        row_slice, offset = slice(offset, offset + count), offset + count
        starts, stops = (
            bounds.tolist()
            for bounds in merge_spans(all_starts[row_slice], all_stops[row_slice])
        )
        kept_bytes = b"".join(
            text[gap_start:gap_stop]
            for gap_start, gap_stop in zip([0, *stops], [*starts, len(text)])
        )
        results.append((list(zip(starts, stops)), kept_bytes))
    return results


def _word_runs_to_byte_spans(
    texts: pa.Array, run_lists: pa.ListArray
) -> list[list[tuple]]:
    """Merge each text's word runs and convert them to (start byte, exclusive stop byte, word count)."""
    all_starts, all_stops = (
        field.to_numpy(zero_copy_only=False) for field in run_lists.flatten().flatten()
    )
    counts = run_lists.value_lengths().fill_null(0).to_numpy()
    rows_with_runs = np.flatnonzero(counts)
    offsets = sizes_to_offsets(counts)
    words = split_words(texts.take(rows_with_runs), NOT_SPACE, lower=False)
    results = [[] for _ in counts]
    for row_idx, word_offset in zip(rows_with_runs.tolist(), words.bounds.tolist()):
        row_slice = slice(offsets[row_idx], offsets[row_idx + 1])
        run_starts, run_stops = merge_spans(
            all_starts[row_slice] + word_offset, all_stops[row_slice] + word_offset
        )
        columns = (
            words.starts[run_starts],
            words.stops[run_stops - 1],
            run_stops - run_starts,
        )
        results[row_idx] = list(zip(*(column.tolist() for column in columns)))
    return results
