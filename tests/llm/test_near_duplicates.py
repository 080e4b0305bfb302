import random

import numpy as np
import pytest

from skytally.llm.minhash import MinHash
from skytally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from skytally.operators.graphs import connected_components
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 160])
def test_similarity_estimates_correct_for_random_bit_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    n_exclusive = (200 - shared) // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (60, 200), np.uint64)
    left, right = (
        minhash.signatures(minhash.minima(list(sets)))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = minhash.similarity(left, right)
    assert left.nbytes == 60 * 64 * bits and estimates.mean() == pytest.approx(
        shared / 200, abs=0.02
    )
    assert estimates.min() >= minhash.lowest_estimate(shared / 200)


def test_no_edges_are_missed_for_near_threshold_or_chained_documents(spark):
    rng = random.Random(11)
    base_words = generate_text(11, 80).split()
    chain_words = generate_text(12, 160).split()

    def make_variant(variant_id):
        positions = rng.sample(range(len(base_words)), rng.randint(2, 5))
        return " ".join(
            f"new{variant_id}x{pos}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [make_variant(variant_id) for variant_id in range(150)] + [
        " ".join(chain_words[pos : pos + 60]) for pos in range(0, 100, 5)
    ]
    texts += ["a b c d e", "A b c d e f", "g h i j", "g h i j k", "solo", " SOLO\n"]
    docs = make_edge_case_documents() + list(
        zip(rng.sample(range(100, 999), len(texts)), texts)
    )
    expected = brute_force.near_duplicate_classes(docs, 2)
    assert 40 < sum(row[3] for row in expected) < 150
    assert_same_rows(
        cluster_near_duplicates(
            make_documents_df(spark, docs), SimilarityConfig(2), block_rows=8
        ).collect(),
        expected,
    )


def test_buckets_skewed_by_common_passage_are_split_without_losing_edges(
    spark, monkeypatch
):
    monkeypatch.setattr("skytally.llm.near_duplicates.CROWD_BLOCKS", 1)
    passage = generate_text(13, 41)
    docs = [(n, f"{passage} {generate_text(100 + n, 12)}") for n in range(120)]
    # Documents 200 and 201 share only the passage, giving a Jaccard similarity of exactly 0.8.
    docs += [
        (200, f"{passage} {generate_text(14, 5)}"),
        (201, f"{passage} {generate_text(15, 5)}"),
        (202, f"{docs[50][1]} more"),
    ]
    expected = brute_force.near_duplicate_classes(docs, 2)
    assert [row[0] for row in expected if not row[3]] == [201, 202]
    assert_same_rows(
        cluster_near_duplicates(
            make_documents_df(spark, docs), SimilarityConfig(2), block_rows=1
        ).collect(),
        expected,
    )


def test_large_cluster_with_outliers_uses_about_one_edge_per_document(
    spark, monkeypatch
):
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        "skytally.llm.near_duplicates.connected_components", connected_components_spy
    )
    passage = generate_text(16, 80)
    # The last ten documents are below the similarity threshold, but too close to it for MinHash to rule them out.
    docs = [
        (n, f"{passage} {generate_text(100 + n, 2 if n < 200 else 22)}")
        for n in range(210)
    ]
    expected = brute_force.near_duplicate_classes(docs, 2)
    assert sum(row[3] for row in expected) == 11
    assert_same_rows(
        cluster_near_duplicates(
            make_documents_df(spark, docs), SimilarityConfig(2)
        ).collect(),
        expected,
    )
    assert max(edge_counts) <= 1.5 * len(docs)


def test_keeps_one_document_per_cluster_and_deduplicates_identical_rows(spark):
    docs = make_edge_case_documents() + [(3, " \t\r\n\v\f"), (4, "word")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, docs))
    )
    expected = {
        doc
        for doc, row in zip(docs, brute_force.near_duplicate_classes(docs, 5))
        if row[3]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
    assert_columns_preserved(deduplicated_df, replaced=())


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
