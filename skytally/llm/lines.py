"""Deduplicate lines shared by many documents, such as licences and navigation, keeping each in one document.

Most lines are unique. Two Bloom filters exclude those before the shuffle, so only duplicate candidates are
shuffled to get exact counts and choose the document that keeps each line.
"""

import hashlib
from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import bind
from skytally.llm.bloom import BROADCAST_BYTES, find_duplicate_candidates
from skytally.llm.frames import (
    ROW_KEY_SCHEMA,
    map_chunks,
    row_key,
    store,
    stored_alone,
    text_or_empty,
    utf8,
    join_findings,
)
from skytally.sizing import broadcast_if_small, prepare_for_skew_join

# Accounts for line numbers taking many times their on-disk size once they are broadcast.
_SIZE_INFLATION_FACTOR = 16


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    largest_id_first: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased; keys are compared by
    SHA-256. If a key has at least `min_chars` code points and occurs in at least `min_documents` rows, its lines are
    kept only in the document with the smallest doc_id, or the largest if `largest_id_first`. The line numbers to
    drop are broadcast if they fit in `broadcast_bytes`; otherwise each text is shuffled once.

    A null or empty text counts as one empty line and is unchanged. Duplicate rows each count as a document and all
    get the same result. Null ids sort last.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents hold it.")
    lines_to_drop = _find_lines_to_drop(
        docs, min_chars, min_documents, largest_id_first, broadcast_bytes
    )
    return join_findings(
        docs,
        broadcast_if_small(lines_to_drop, broadcast_bytes // _SIZE_INFLATION_FACTOR),
        _remove_flagged_lines,
    )


@stored_alone
def _find_lines_to_drop(
    docs: DataFrame,
    min_chars: int,
    min_documents: int,
    largest_id_first: bool,
    broadcast_bytes: int,
) -> DataFrame:
    """Return (row, line_numbers) for each document that has lines to drop."""
    extract_keys = partial(_extract_line_keys, min_chars=min_chars)
    line_keys = store(
        map_chunks(
            docs.select(row_key(), utf8()),
            extract_keys,
            f"{ROW_KEY_SCHEMA}, key binary, line_numbers array<int>",
        )
    )
    candidates = store(find_duplicate_candidates(line_keys, "key", broadcast_bytes))

    pick_doc_id = F.max if largest_id_first else F.min
    key_counts = candidates.groupBy("key").agg(
        F.count("*").alias("documents"), pick_doc_id("row.doc_id").alias("keeper")
    )
    duplicate_keys = prepare_for_skew_join(
        key_counts.filter(F.col("documents") >= min_documents), "key"
    )
    lines_to_drop = candidates.join(duplicate_keys, "key").filter(
        ~F.col("row.doc_id").eqNullSafe(F.col("keeper"))
    )
    return lines_to_drop.groupBy("row").agg(
        F.flatten(F.collect_set("line_numbers")).alias("line_numbers")
    )


def _extract_line_keys(chunk: pa.RecordBatch, min_chars: int) -> dict:
    """Return one row per text and distinct line key of at least `min_chars` code points."""
    row_indices, digests, line_numbers = [], [], []
    for row_index, text in enumerate(chunk["text"].to_pylist()):
        line_numbers_by_key = defaultdict(list)
        for line_number, line in enumerate(text.lower().split(b"\n")):
            line_numbers_by_key[line.strip()].append(line_number)
        for key, key_line_numbers in line_numbers_by_key.items():
            if len(key.decode(errors="replace")) >= min_chars:
                row_indices.append(row_index)
                digests.append(hashlib.sha256(key).digest())
                line_numbers.append(key_line_numbers)
    return {
        "row": chunk["row"].take(pa.array(row_indices, pa.int64())),
        "key": digests,
        "line_numbers": line_numbers,
    }


def _remove_flagged_lines(found: Column) -> Column:
    drop_indices = found["line_numbers"]

    def build_result(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        deduplicated_text = F.array_join(
            F.transform(keep_indices, lambda i: lines[i]), "\n"
        )
        return F.struct(
            F.when(drop_indices.isNull(), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(drop_indices), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return bind(F.split(text_or_empty(), "\n"), build_result)
