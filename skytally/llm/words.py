"""Vectorized word tokenization and shingling for batches of UTF-8 texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from skytally.llm.arrays import sizes_to_offsets, concat_ranges, text_bytes

NOT_SPACE = rb"[^\x20\x09-\x0D]"
# Digits, a-z and all non-ASCII bytes; intended for lowercased text.
ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text i consists of ``ids[bounds[i]:bounds[i + 1]]``, as indices into `vocabulary`.

    `starts` and `stops` are the byte offsets of each word within its text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: pa.Array, byte_pattern: bytes, lower: bool) -> TokenizedTexts:
    """Tokenize `texts` into maximal runs of bytes in the regex class `byte_pattern`, lowercasing A-Z first if `lower`."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    separators = re.sub(byte_pattern, b"", bytes(range(256)))
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )

    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(raw.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts - text_starts,
        stops - text_starts,
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across machines."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in values], np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values in which every input bit affects every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `size` lowercased words.

    A text with fewer than `size` words yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(texts, NOT_SPACE, lower=True)
    word_counts = np.diff(words.bounds)
    # Zero-pad between texts so that no shingle crosses a text boundary.
    offsets = sizes_to_offsets(word_counts + size)
    padded = np.zeros(offsets[-1] + size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hash_strings(words.vocabulary)[
        words.ids
    ]

    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)

    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
