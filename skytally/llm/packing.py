"""Tokenize documents and pack them into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than capacity / (k + 1) and at most capacity / k belongs to size class k, and a sequence of class k
holds exactly k such pieces. This needs no search and no coordination between workers, so each task packs the
documents it tokenizes, with one open sequence per class, and tokens are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.arrays import iter_chunks
from skytally.llm.encoding import ID_TYPE, Encoder, CachedWordEncoder
from skytally.llm.frames import share, utf8

_SEQUENCES_PER_BATCH = 256
_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


class Piece(NamedTuple):
    """A contiguous slice of token `ids`, beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after `length` tokens. The head is copied so an open sequence cannot pin a long document in memory."""
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length].copy()), tail


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 2048,
    classes: int = 32,
    max_padding: float = 0.03,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, ``ids`` (32-bit little-endian, unpadded) and ``pieces``.
    `eos_token_id` is appended to each document, and every token belongs to exactly one piece. A piece is (doc_id, start
    in the document, length, doc_tokens, offset in the sequence). Sequence ids are unique but not consecutive.

    A document is split if keeping it whole would pad its size class's sequences by more than the fraction
    `max_padding`; at 0.5 or above, that happens only if it exceeds `capacity`. Pieces of class `classes` or higher, and
    those whose sequence is still open when a task ends, are concatenated and split at sequence boundaries.

    `tokenizer_file` is a local JSON file for the `tokenizers` library and is broadcast. Set `by_word` if the
    tokenizer drops whitespace and never merges across it; each worker then caches the words it has encoded.

    A null or empty text yields only `eos_token_id`. Every row is packed, even if its id is null or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each worker deserializes a broadcast once, so the encoder and its cache are reused across tasks.
    encoder = share(
        docs.sparkSession,
        CachedWordEncoder(tokenizer_json) if by_word else Encoder(tokenizer_json),
    )
    spark_schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(batches, encoder.value, eos_token_id)
        pieces = chain.from_iterable(
            split_into_size_classes(doc, capacity, classes, max_padding)
            for doc in documents
        )
        sequences = enumerate(
            pack_harmonic(pieces, capacity, classes),
            start=TaskContext.get().partitionId() << 32,
        )
        for batch in batched(sequences, _SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(*sequence) for sequence in batch], arrow_schema
            )

    # Sort for determinism: a task retried after executor loss must build the same sequences.
    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), utf8()
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, spark_schema)


def split_into_size_classes(
    document: Piece, capacity: int, classes: int, max_padding: float
) -> Iterator[Piece]:
    """Split off pieces of capacity // k tokens until the remainder can be packed within `max_padding`."""
    while length := len(document.ids):
        size_class = capacity // length
        within_padding_limit = size_class >= classes or size_class * length >= max(
            1, capacity * (1 - max_padding)
        )
        piece, document = document.split(
            length if within_padding_limit else capacity // (size_class + 1)
        )
        yield piece


def pack_harmonic(
    pieces: Iterable[Piece], capacity: int, classes: int
) -> Iterator[list[Piece]]:
    """Pack pieces of at most `capacity` tokens into sequences by size class."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    mixed_sequence: list[Piece] = []
    remaining_capacity = capacity

    def pack_mixed(piece: Piece) -> Iterator[list[Piece]]:
        nonlocal mixed_sequence, remaining_capacity
        while len(piece.ids):
            head, piece = piece.split(remaining_capacity)
            mixed_sequence.append(head)
            remaining_capacity -= len(head.ids)
            if not remaining_capacity:
                yield mixed_sequence
                mixed_sequence, remaining_capacity = [], capacity

    for piece in pieces:
        size_class = capacity // len(piece.ids)
        if size_class >= classes:
            yield from pack_mixed(piece)
            continue
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    for piece in chain.from_iterable(open_sequences.values()):
        yield from pack_mixed(piece)
    if mixed_sequence:
        yield mixed_sequence


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    token_bytes = b"".join(piece.ids for piece in pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": token_bytes,
        "pieces": piece_metadata,
    }


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_token_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_token_id], ID_TYPE)
    for chunk in iter_chunks(batches):
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            yield Piece(doc_id, 0, np.concatenate((token_ids, eos)), len(token_ids) + 1)
