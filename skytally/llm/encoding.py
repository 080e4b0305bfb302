"""Encode texts as token ids using a tokenizer from the `tokenizers` library."""

from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from skytally.llm.arrays import sizes_to_offsets, concat_ranges
from skytally.llm.words import NOT_SPACE, split_words

ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 2000


class Encoder:
    """Encodes whole texts. The tokenizer is serialized to the workers as its JSON `definition`."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        return [
            np.array(
                self.tokenizer.encode(string, add_special_tokens=False).ids, ID_TYPE
            )
            for string in strings
        ]


class CachedWordEncoder(Encoder):
    """Encodes texts by concatenating per-word token ids from a fixed-size cache.

    This is much faster than `Encoder` and gives the same ids, provided the tokenizer drops whitespace and never
    merges tokens across it. A word's 128-bit hash supplies its cache slot and a fingerprint to detect collisions.
    Each slot points into a pool of token ids.
    """

    def __init__(
        self, definition: str, slots: int = 2**22, pool_ids: int = 2**23
    ) -> None:
        super().__init__(definition)
        self.slots, self.pool_ids = slots, pool_ids
        self.table, self.pool, self.used = None, None, 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, NOT_SPACE, lower=False)
        entries = self._entries(words.vocabulary.to_numpy(zero_copy_only=False))
        sizes = entries["size"][words.ids]
        token_ids = self.pool[concat_ranges(entries["start"][words.ids], sizes)]
        return np.split(token_ids, sizes_to_offsets(sizes)[words.bounds[1:-1]])

    def _entries(self, words: np.ndarray) -> np.ndarray:
        """Return the cache entry for each of the distinct `words`, tokenizing and caching any misses."""
        if self.table is None or self.used > self.pool_ids:
            self.table = np.zeros(
                self.slots,
                [("check", np.uint64), ("start", np.int32), ("size", np.int32)],
            )
            self.pool, self.used = np.zeros(self.pool_ids, ID_TYPE), 0
        slot_hashes, fingerprints = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64)
            .reshape(-1, 2)
            .T
        )
        slots = (slot_hashes % np.uint64(self.slots)).astype(np.int64)
        entries = self.table[slots]
        misses = np.flatnonzero(entries["check"] != fingerprints)

        token_ids, sizes = self._tokenize(words[misses])
        offsets = self.used + sizes_to_offsets(sizes)
        self.used = offsets[-1]
        if self.used > len(self.pool):
            self.pool = np.append(
                self.pool, np.zeros(self.used - len(self.pool), ID_TYPE)
            )
        self.pool[offsets[0] : self.used] = token_ids
        entries["check"][misses], entries["start"][misses], entries["size"][misses] = (
            fingerprints[misses],
            offsets[:-1],
            sizes,
        )
        self.table[slots[misses]] = entries[misses]
        return entries

    def _tokenize(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the number of tokens per word."""
        token_ids, sizes = [], []
        for batch in batched(
            (word.decode(errors="replace") for word in words), _WORDS_PER_CALL
        ):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return np.array(token_ids, ID_TYPE), np.array(sizes, np.int64)
