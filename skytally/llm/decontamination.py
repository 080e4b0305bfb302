"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. Every suffix of every
benchmark item is then looked up by binary search, extending the match one word at a time until it fails. The search
does not shuffle the corpus; the benchmark is broadcast in size-bounded blocks.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    bisect,
    sizes_to_offsets,
    positions_to_item_indices,
    concat_ranges,
    run_bounds,
)
from skytally.llm.frames import (
    row_key,
    share,
    store,
    make_text_udf,
    unique_column_name,
    utf8,
    with_struct_fields,
    join_findings,
)
from skytally.llm.words import ALPHANUMERIC, split_words

BLOCK_BYTES = 16 * 2**20
SHARD_BYTES = 4 * 2**20
_ARRAY_FIELDS = ("item_ids", "passages")
_MATCHES_SCHEMA = """struct<
    n_words: long, item_ids: array<string>,
    passages: array<struct<start: long, length: long, item_id: string, item_start: long>>
>"""


class BenchmarkBlock(NamedTuple):
    """A block of tokenized benchmark items.

    Item i starts at ``symbols[firsts[i]]`` and is zero-terminated. Word n of `vocabulary` is encoded as n + 1.
    """

    item_ids: list[str | None]
    vocabulary: pa.Array
    symbols: np.ndarray
    firsts: np.ndarray


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of `docs`, describing its exact word-level matches with `benchmark` (item_id, text).

    Words are runs of digits, a-z and non-ASCII characters after lower-casing A-Z. A match must span at least
    `window_words` words, or the whole of a shorter item. The columns after ``doc_id`` and ``n_words`` are:

    - ``passages``: the matches not contained in another, as (start, length, item_id, item_start), measured in words
      with zero-based offsets. Ties between items are broken by lowest ID, then earliest position.
    - ``n_hit``: the number of words covered by any match; ``longest_match``: the word count of the longest match.
    - ``item_ids``: the distinct IDs of all matching items, sorted as strings.
    - ``contaminated``: whether there is any match.

    Null and empty texts, in either input, have no words and never match. Matches against an item with a null ID
    are counted but omitted from ``item_ids``. Duplicate rows get the same result, and doc_id may be null.

    A benchmark of up to `block_bytes` needs one pass over the corpus and no shuffle. Each additional block needs
    another pass, whose matches are joined back; a passage may then be contained in one from another block.
    """

    def build_report_fields(
        n_words: Column, item_ids: Column, passages: Column
    ) -> Column:
        return F.struct(
            n_words.alias("n_words"),
            _count_covered_words(passages).alias("n_hit"),
            F.coalesce(F.array_max(passages["length"]), F.lit(0)).alias(
                "longest_match"
            ),
            item_ids.alias("item_ids"),
            passages.alias("passages"),
            (F.size(passages) > 0).alias("contaminated"),
        )

    return _with_benchmark_matches(
        docs.select("doc_id", "text"),
        benchmark,
        window_words,
        block_bytes,
        build_report_fields,
    ).drop("text")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return, unchanged, the rows of `docs` for which `build_contamination_report` finds no match."""
    flag_column = unique_column_name(docs, "clean")

    def build_clean_flag(n_words: Column, item_ids: Column, passages: Column) -> Column:
        return F.struct((F.size(passages) == 0).alias(flag_column))

    return (
        _with_benchmark_matches(
            docs, benchmark, window_words, block_bytes, build_clean_flag
        )
        .filter(flag_column)
        .drop(flag_column)
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all nonzero symbols, sorted by their zero-terminated suffixes.

    `symbols` must end with a zero. Uses prefix doubling; each iteration sorts only the suffixes that are still tied.
    """
    suffix_array = np.flatnonzero(symbols)
    terminators = np.flatnonzero(symbols == 0)
    lengths = np.repeat(terminators, np.diff(terminators, prepend=-1)) - np.arange(
        len(symbols)
    )
    ranks = symbols.astype(np.int64)
    tied_indices = np.arange(len(suffix_array))
    depth = 1
    while len(tied_indices):
        tied_suffixes = suffix_array[tied_indices]
        keys = ranks[tied_suffixes] << 32 | ranks[tied_suffixes + depth]
        order = np.argsort(keys)
        suffix_array[tied_indices] = tied_suffixes = tied_suffixes[order]
        bounds = run_bounds(keys[order])
        sizes = np.diff(bounds)
        ranks[tied_suffixes] = np.repeat(tied_indices[bounds[:-1]] + 1, sizes)
        depth *= 2
        tied_indices = tied_indices[
            np.repeat(sizes > 1, sizes) & (lengths[tied_suffixes] >= depth)
        ]
    return suffix_array


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
    build_fields: Callable[..., Column],
) -> DataFrame:
    """Add the fields of the struct ``build_fields(n_words, item_ids, passages)`` to `docs` as columns."""

    def match_block(block: BenchmarkBlock) -> Column:
        broadcast_block = share(docs.sparkSession, block)
        return make_text_udf(
            lambda shard: _search_shard(shard, broadcast_block.value, window_words),
            _MATCHES_SCHEMA,
            SHARD_BYTES,
        )(utf8())

    def materialize_matches(block: BenchmarkBlock) -> DataFrame:
        return store(
            docs.select(row_key(), F.inline(F.array(match_block(block)))).filter(
                F.size("passages") > 0
            )
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    first_matches = match_block(next(blocks))
    extra_match_dfs = list(map(materialize_matches, blocks))
    if not extra_match_dfs:
        return with_struct_fields(
            docs,
            build_fields(
                first_matches["n_words"],
                *(first_matches[name] for name in _ARRAY_FIELDS)
            ),
        )

    def merge_matches(extra_matches: Column) -> Column:
        merged_arrays = (
            F.sort_array(
                F.array_union(
                    first_matches[name], F.coalesce(extra_matches[name], F.array())
                )
            )
            for name in _ARRAY_FIELDS
        )
        return build_fields(first_matches["n_words"], *merged_arrays)

    agg_exprs = (F.flatten(F.collect_set(name)).alias(name) for name in _ARRAY_FIELDS)
    return join_findings(
        docs,
        reduce(DataFrame.union, extra_match_dfs).groupBy("row").agg(*agg_exprs),
        merge_matches,
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Hash-partition the benchmark into blocks, each verified to fit in `block_bytes`, excluding its largest item."""
    items = benchmark.select(F.col("item_id").cast("string"), utf8()).distinct()
    size = F.length("text") + F.length(F.coalesce("item_id", F.lit("")))
    items = store(
        items.select(
            "*", size.alias("size"), F.xxhash64("item_id", "text").alias("lot")
        )
    )

    def has_oversized_block(n_blocks: int) -> bool:
        block_sizes = items.groupBy(F.pmod("lot", F.lit(n_blocks))).agg(
            (F.sum("size") - F.max("size")).alias("load")
        )
        return not block_sizes.filter(F.col("load") > block_bytes).isEmpty()

    n_blocks = 1 + (items.agg(F.sum("size")).first()[0] or 0) // block_bytes
    while n_blocks > 1 and has_oversized_block(n_blocks):
        n_blocks += 1 + n_blocks // 4
    for block_index in range(n_blocks):
        block = items.filter(F.pmod("lot", F.lit(n_blocks)) == block_index).toArrow()
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = split_words(block["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        yield BenchmarkBlock(
            block["item_id"].to_pylist(),
            words.vocabulary,
            *_append_terminators(words.ids + 1, words.bounds)
        )


def _append_terminators(
    word_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs with a zero terminator after each text, and the offsets of the texts in that array."""
    word_counts = np.diff(bounds)
    offsets = sizes_to_offsets(word_counts + 1)
    symbols = np.zeros(offsets[-1], np.int32)
    symbols[concat_ranges(offsets[:-1], word_counts)] = word_ids
    return symbols, offsets


def _search_shard(
    texts: pa.Array, block: BenchmarkBlock, window_words: int
) -> list[tuple]:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    # Words outside the benchmark vocabulary can never match, so encode them as suffix terminators.
    symbol_lookup = (
        pc.index_in(words.vocabulary, block.vocabulary).fill_null(-1).to_numpy() + 1
    )
    symbols, doc_offsets = _append_terminators(symbol_lookup[words.ids], words.bounds)
    suffix_array = build_suffix_array(symbols)

    match_lengths, benchmark_starts = np.zeros((2, len(symbols)), np.int64)
    matching_items = defaultdict(set)
    for depth, query_starts, low, high, is_min_length in _narrow_suffix_ranges(
        symbols, suffix_array, block, window_words
    ):
        unique_indices = np.unique(low, return_index=True)[1]
        sizes = (high - low)[unique_indices]
        occurrences = suffix_array[concat_ranges(low[unique_indices], sizes)]
        match_lengths[occurrences], benchmark_starts[occurrences] = depth, np.repeat(
            query_starts[unique_indices], sizes
        )
        window_matches = np.column_stack(
            (positions_to_item_indices(block.firsts, query_starts), low, high)
        )[is_min_length]
        for item_index, range_start, range_stop in set(
            map(tuple, window_matches.tolist())
        ):
            for doc_index in set(
                positions_to_item_indices(
                    doc_offsets, suffix_array[range_start:range_stop]
                ).tolist()
            ):
                matching_items[doc_index].add(block.item_ids[item_index])

    starts = np.flatnonzero(match_lengths)
    starts = starts[
        run_bounds(np.maximum.accumulate(starts + match_lengths[starts]))[:-1]
    ]
    passages = defaultdict(list)
    for start, doc_index, item_index in zip(
        starts,
        positions_to_item_indices(doc_offsets, starts).tolist(),
        positions_to_item_indices(block.firsts, benchmark_starts[starts]),
    ):
        item_start = benchmark_starts[start] - block.firsts[item_index]
        passages[doc_index].append(
            (
                start - doc_offsets[doc_index],
                match_lengths[start],
                block.item_ids[item_index],
                item_start,
            )
        )
    word_counts = enumerate(np.diff(words.bounds).tolist())
    return [
        (n_words, sorted(matching_items[doc_index] - {None}), passages[doc_index])
        for doc_index, n_words in word_counts
    ]


def _narrow_suffix_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    block: BenchmarkBlock,
    window_words: int,
) -> Iterator[tuple]:
    """Narrow the matching suffix array ranges for all benchmark suffixes at once, one word at a time.

    For each depth, yields: the depth; the start offsets of the benchmark suffixes that still match and have reached
    their minimum match length; the lower and upper bounds of their suffix array ranges; and a mask of those whose
    minimum match length equals this depth.
    """
    item_lengths = np.diff(block.firsts) - 1
    query_counts = np.maximum(item_lengths - window_words + 1, item_lengths > 0)
    query_starts = concat_ranges(block.firsts[:-1], query_counts)
    min_lengths = np.repeat(np.minimum(item_lengths, window_words), query_counts)
    low, high = np.zeros(len(query_starts), np.int64), np.full(
        len(query_starts), len(suffix_array)
    )

    def find_lower_bounds(
        low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        return bisect(
            low,
            high,
            lambda active, mid: symbols[suffix_array[mid] + depth] < targets[active],
        )

    depth = 0
    while len(query_starts):
        targets = block.symbols[query_starts + depth]
        low = find_lower_bounds(low, high, depth, targets)
        high = find_lower_bounds(low, high, depth, targets + 1)
        has_match = (targets > 0) & (low < high)
        query_starts, min_lengths, low, high = (
            query_starts[has_match],
            min_lengths[has_match],
            low[has_match],
            high[has_match],
        )
        depth += 1
        is_long_enough = min_lengths <= depth
        yield depth, query_starts[is_long_enough], low[is_long_enough], high[
            is_long_enough
        ], min_lengths[is_long_enough] == depth


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. `passages` must be sorted by start."""

    def accumulate_coverage(acc: Column, passage: Column) -> Column:
        max_stop = F.greatest(acc["reached"], passage["start"] + passage["length"])
        covered_words = (
            acc["words"] + max_stop - F.greatest(acc["reached"], passage["start"])
        )
        return F.struct(max_stop.alias("reached"), covered_words.alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        passages,
        F.struct(zero.alias("reached"), zero.alias("words")),
        accumulate_coverage,
    )["words"]
