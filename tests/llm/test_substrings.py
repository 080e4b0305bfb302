import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.substrings import remove_repeated_substrings
from skytally.llm.suffix_sort import PRIME, HashedSuffixes, sort_suffixes
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.measuring import stages_run


def assert_matches_brute_force(result_df, docs, min_bytes):
    rows = result_df.select("doc_id", "removed_spans", "kept_bytes").collect()
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    ]
    assert_same_rows(actual, brute_force.without_repeated_substrings(docs, min_bytes))


def assert_passages_match_brute_force(result_df, docs, passage_words):
    rows = result_df.select("doc_id", "repeated_passages").collect()
    actual = [(doc_id, list(map(tuple, passages))) for doc_id, passages in rows]
    assert any(passages for _, passages in actual)
    assert_same_rows(actual, brute_force.repeated_passages(docs, passage_words))


@pytest.mark.parametrize("prime", [PRIME, 251])
def test_suffix_sort_is_exact_despite_hash_collisions(monkeypatch, prime):
    verify_results = []
    original_verify = HashedSuffixes.verify
    monkeypatch.setattr(
        HashedSuffixes,
        "verify",
        lambda *args: verify_results.append(original_verify(*args))
        or verify_results[-1],
    )
    rng = np.random.default_rng(6)
    bounds = np.array([0, 1, 3, 10, 31])
    for _ in range(30):
        data = rng.integers(0, 3, 90, np.uint8)
        starts, lengths = rng.integers(0, 60, 31), rng.integers(0, 31, 31)
        suffixes = [
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ]
        order, lcp_lengths = sort_suffixes(data, starts, lengths, bounds, prime)
        for first, stop in pairwise(bounds):
            expected = sorted(suffixes[first:stop])
            assert [suffixes[index] for index in order[first:stop]] == expected
            assert lcp_lengths[first:stop].tolist() == [
                0,
                *(len(commonprefix(pair)) for pair in pairwise(expected)),
            ]
    assert all(verify_results) == (prime == PRIME)


def test_handles_edge_case_documents_and_repeats_at_length_threshold(spark):
    shared_texts = [
        generate_text(20 + size, 100).replace("é", "e")[:size]
        for size in (399, 400, 401)
    ]
    docs = make_edge_case_documents() + [
        (100 + n, f"{n}{text}{n}") for text in shared_texts for n in range(2)
    ]
    docs += [
        (110, f"é{generate_text(30, 100)}"),
        (111, f"©{generate_text(30, 100)}"),
        (112, "z" * 400),
        (113, "y" * 401),
    ]
    result_df = remove_repeated_substrings(
        with_clashing_columns(make_documents_df(spark, docs))
    )
    assert_matches_brute_force(result_df, docs, 400)
    assert_columns_preserved(result_df, replaced=("kept_bytes",))


@pytest.mark.parametrize("min_bytes", [1, 14, 60])
def test_finds_all_repeats_with_skewed_buckets_and_small_segments(spark, min_bytes):
    rng = random.Random(min_bytes)

    def make_noise(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    passage = generate_text(7, 12)
    docs = [
        (
            n,
            make_noise(30)
            + passage[rng.randint(0, 9) : rng.randint(50, 62)]
            + make_noise(30),
        )
        for n in range(150)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs), min_bytes, bucket_rows=16, segment_bytes=32
    )
    assert_matches_brute_force(result_df, docs, min_bytes)


def test_passage_detection_ignores_whitespace_and_does_not_affect_removed_spans(spark):
    shared_passages = [generate_text(40 + size, size).split() for size in (50, 51, 52)]
    separators = list(enumerate((" ", "\r\n\t")))
    docs = make_edge_case_documents() + [
        (100 + n, f"{n} {separator.join(words)} {n}")
        for words in shared_passages
        for n, separator in separators
    ]
    docs += [(110, "z " * 51), (111, "y " * 52)]
    result_df = remove_repeated_substrings(
        with_clashing_columns(make_documents_df(spark, docs)), passage_words=51
    )
    assert_passages_match_brute_force(result_df, docs, 51)
    assert_matches_brute_force(result_df, docs, 400)
    assert_columns_preserved(result_df, replaced=("kept_bytes",))


@pytest.mark.parametrize("passage_words", [1, 9])
def test_repeated_passage_ends_at_first_differing_word(spark, passage_words):
    passage = generate_text(7, 12).split()
    docs = [
        (
            n,
            " ".join(
                [f"a{n}", *passage[n % 5 :], f"b{n}", *passage[: 8 + n % 3], f"c{n}"]
            ),
        )
        for n in range(150)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs), 400, 16, 32, passage_words=passage_words
    )
    assert_passages_match_brute_force(result_df, docs, passage_words)


def test_texts_without_repeats_are_shuffled_only_once(spark, no_automatic_broadcast):
    rng = random.Random(3)
    docs = [
        (n, " ".join(rng.randbytes(8).hex() for _ in range(600))) for n in range(100)
    ]
    input_df = make_documents_df(
        spark,
        docs
        + [(100, generate_text(1, 100)), (101, f"other {generate_text(1, 100)} words")],
    ).repartition(4)
    input_df = input_df.localCheckpoint()
    with stages_run(spark) as stages:
        remove_repeated_substrings(input_df, passage_words=51).collect()
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2 * sum(
        len(text) for _, text in docs
    )


def test_non_broadcast_joins_preserve_edge_case_rows_and_columns(
    spark, no_automatic_broadcast
):
    docs = (
        make_edge_case_documents()
        + [(None, generate_text(60, 90))] * 2
        + [(None, None), (200, generate_text(61, 90)), (200, generate_text(62, 90))]
    )
    input_df = with_clashing_columns(make_documents_df(spark, docs)).withColumn(
        "untyped", F.lit(None)
    )
    tables_before = spark.catalog.listTables()
    result_df = remove_repeated_substrings(
        input_df, segment_bytes=256, passage_words=51
    )
    assert spark.catalog.listTables() == tables_before
    assert set(result_df.columns) == {
        *input_df.columns,
        "removed_spans",
        "kept_bytes",
        "repeated_passages",
    }
    assert_passages_match_brute_force(result_df, docs, 51)
    assert_matches_brute_force(result_df, docs, 400)
    assert_columns_preserved(result_df, replaced=("kept_bytes",))
    assert {row.untyped for row in result_df.collect()} == {None}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (3, " \n")]])
def test_input_without_words_has_no_passages(spark, docs):
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs), passage_words=51
    )
    assert [row.repeated_passages for row in result_df.collect()] == [[]] * len(docs)
