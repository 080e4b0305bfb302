import random

import numpy as np
import pytest

from skytally.llm.decontamination import (
    BLOCK_BYTES,
    build_contamination_report,
    drop_contaminated,
    build_suffix_array,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def test_suffix_array_sorts_suffixes_up_to_zero_separator():
    rng = np.random.default_rng(8)
    for zero_fraction in (0, 0.02, 0.3, 1):
        symbols = [
            *(rng.integers(1, 3, 300) * (rng.random(300) >= zero_fraction)).tolist(),
            *[1] * 40,
            0,
        ]
        suffixes = {
            pos: symbols[pos : symbols.index(0, pos)]
            for pos, symbol in enumerate(symbols)
            if symbol
        }
        suffix_array = build_suffix_array(np.array(symbols)).tolist()
        assert sorted(suffix_array) == list(suffixes) and [
            suffixes[pos] for pos in suffix_array
        ] == sorted(suffixes.values())


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_edge_case_documents_and_items_match_brute_force(spark, block_bytes):
    rng = random.Random(9)
    docs = make_edge_case_documents() + [
        (100 + n, ", ".join(rng.choices("XYz", k=n))) for n in range(60)
    ]
    items = [(n, " ".join(rng.choices("xyZ", k=3 + n))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "WORD"),
        (None, "spam eggs " * 9),
        (9, generate_text(10, 40)),
        (23, generate_text(2, 30)),
    ]
    items += items[-6:]
    docs_df = with_clashing_columns(make_documents_df(spark, docs))
    benchmark_df = make_documents_df(spark, items, "item_id")
    expected = list(brute_force.measure_contamination(docs, items, 6))
    report_df = build_contamination_report(docs_df, benchmark_df, 6, block_bytes)
    assert_same_rows(
        report_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(), expected
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, 6, block_bytes)
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [doc for doc, row in zip(docs, expected) if not row[2]],
    )
    assert_columns_preserved(clean_df, replaced=())


def test_longest_matches_report_both_offsets_and_never_span_documents(spark):
    item_words = [f"w{n}" for n in range(40)]
    docs = [
        (1, " ".join(["a", "b", *item_words[5:30], "c", *item_words[30:]])),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
    ]
    report_df = build_contamination_report(
        make_documents_df(spark, docs, partitions=1),
        make_documents_df(spark, [(7, " ".join(item_words))], "item_id"),
    )
    (row,) = report_df.filter("contaminated").collect()
    assert (row["longest_match"], list(map(tuple, row["passages"]))) == (
        25,
        [(2, 25, "7", 5), (28, 10, "7", 30)],
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a few words")]
    assert (
        build_contamination_report(
            make_documents_df(spark, []), make_documents_df(spark, rows, "item_id")
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(
            make_documents_df(spark, rows), make_documents_df(spark, [], "item_id")
        ).collect(),
        rows,
    )
