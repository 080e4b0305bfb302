import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skytally.llm.encoding import Encoder, CachedWordEncoder
from skytally.llm.packing import (
    Piece,
    split_into_size_classes,
    pack_harmonic,
    pack_sequences,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)


def piece(length):
    return Piece(length, 0, np.zeros(length), length)


def test_harmonic_packing_uses_fixed_count_per_size_class_and_merges_leftovers():
    sequences = pack_harmonic(
        map(piece, [60, 40, 30, 45, 26, 33, 5, 50, 27, 28]), capacity=100, classes=4
    )
    lengths = [[len(p.ids) for p in sequence] for sequence in sequences]
    assert lengths == [[60], [40, 45], [30, 26, 33], [5, 50, 27, 18], [10]]


def test_splits_documents_only_when_size_class_exceeds_max_padding():
    def get_split_lengths(length, max_padding):
        return [
            len(p.ids)
            for p in split_into_size_classes(piece(length), 100, 10, max_padding)
        ]

    assert [get_split_lengths(length, 0.05) for length in (96, 48, 70, 241)] == [
        [96],
        [48],
        [50, 20],
        [100, 100, 33, 8],
    ]
    assert [get_split_lengths(length, 0.5) for length in (51, 241)] == [
        [51],
        [100, 100, 41],
    ]


def test_cached_word_encoder_matches_full_text_encoder_when_cache_overflows():
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    rng = random.Random(5)
    parts = [
        *" \t\n\x1c\x85\xa0\u2028\u0301'.,sΣİe😀",
        "ll",
        "12",
        "<|endoftext|>",
        *generate_text(5, 9).split(),
    ]
    encoder = Encoder(tokenizer_json)
    cached_encoder = CachedWordEncoder(tokenizer_json, slots=16, pool_ids=400)
    for size in (0, 3, 40, 400, 40, 3):
        texts = pa.array(
            ["".join(rng.choices(parts, k=size)).encode() for _ in range(8)]
        )
        assert [ids.tolist() for ids in cached_encoder.encode(texts)] == [
            ids.tolist() for ids in encoder.encode(texts)
        ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_word):
    docs = make_edge_case_documents()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected.update(
            (doc_id, len(ids), pos, token_id) for pos, token_id in enumerate(ids)
        )

    docs_df = with_clashing_columns(make_documents_df(spark, docs))
    sequences = pack_sequences(
        docs_df, tokenizer_file(name), 7, capacity=100, by_word=by_word
    ).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert (
            len(ids)
            == sequence["n_tokens"]
            == sum(p["length"] for p in sequence["pieces"])
            <= 100
        )
        for doc_id, start, length, doc_tokens, offset in sequence["pieces"]:
            actual.update(
                (doc_id, doc_tokens, start + n, ids[offset + n]) for n in range(length)
            )
    assert actual == expected and len({row["sequence_id"] for row in sequences}) == len(
        sequences
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    def collect_sequences(docs):
        return pack_sequences(
            make_documents_df(spark, docs, partitions=1),
            tokenizer_file(),
            1,
            capacity=64,
        ).collect()

    docs = [(n, generate_text(n, n)) for n in range(40)]
    assert_same_rows(collect_sequences(docs), collect_sequences(docs[::-1]))
    assert collect_sequences([]) == []
