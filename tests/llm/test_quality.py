import random

import pytest
from pyspark.sql import functions as F

from skytally.llm.quality import fit_beta_prior, drop_low_quality, build_quality_report
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def test_counts_match_brute_force_for_edge_case_and_boundary_documents(spark):
    rng = random.Random(1)
    docs = make_edge_case_documents() + [
        (100 + n, " ".join(rng.choices("ab", k=n))) for n in range(30)
    ]
    docs += [
        (200, f"a b c d e a b c d e {generate_text(1, 40)}"),
        (201, f"a b c d e a b c d e {generate_text(1, 39)}"),
    ]
    docs += [(202, "#*$%&|<> @\n\n\n \n \nx\nx \nx\r\nx")]
    docs_df = with_clashing_columns(make_documents_df(spark, docs)).withColumn(
        "source", F.lit(None).cast("string")
    )
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs]
    assert [row[-1] for row in expected[-3:-1]] == [False, True]
    assert_same_rows(
        build_quality_report(docs_df).collect(),
        [(*row, not row[-1], None, None) for row in expected],
    )

    filtered_df = drop_low_quality(docs_df)
    assert_same_rows(
        filtered_df.select("doc_id", "text").collect(),
        [doc for doc, row in zip(docs, expected) if not row[-1]],
    )
    assert_columns_preserved(filtered_df, replaced=())


def test_rejects_entire_low_quality_host_unless_sample_is_small(spark):
    host_counts = {f"usual{i}": (20, 2) for i in range(12)} | {
        "spam": (30, 27),
        "tiny": (3, 2),
        None: (10, 9),
    }
    docs = [
        (host, "junk" if n < n_failed else generate_text(n, 12))
        for host, (n_docs, n_failed) in host_counts.items()
        for n in range(n_docs)
    ]
    docs_df = spark.createDataFrame(
        [(n, *doc) for n, doc in enumerate(docs)],
        "doc_id long, source string, text string",
    )
    kept_by_host = dict(
        build_quality_report(docs_df).groupBy("host").agg(F.count_if("kept")).collect()
    )
    assert (
        kept_by_host["usual0"],
        kept_by_host["spam"],
        kept_by_host["tiny"],
        kept_by_host[None],
    ) == (18, 0, 1, 1)


def test_saturated_bitmap_drops_only_failed_documents_and_rejected_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr("skytally.llm.quality.BITMAP_WORDS", 1)
    host_counts = {f"usual{i}": (20, 2) for i in range(12)} | {
        "spam": (300, 270),
        None: (10, 9),
    }
    docs = [
        (host, f"junk {n}" if n < n_failed else generate_text(n, 12))
        for host, (n_docs, n_failed) in host_counts.items()
        for n in range(n_docs)
    ]
    docs_df = spark.createDataFrame(
        [(None, *doc) for doc in docs], "doc_id long, source string, text string"
    )
    expected = [
        (None, host, text)
        for host, text in docs
        if host != "spam" and not text.startswith("junk")
    ]
    assert_same_rows(drop_low_quality(docs_df).collect(), expected)


def test_fit_beta_prior_recovers_generating_distribution(spark):
    rng = random.Random(2)
    doc_counts = [rng.randint(1, 60) for _ in range(4000)]
    host_counts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(3, 12)))
        for n_docs in doc_counts
    ] + [(10**9, 9 * 10**8)]
    prior = fit_beta_prior(
        spark.createDataFrame(host_counts, "documents long, failures long")
    )
    assert prior == pytest.approx((0.2, 15), rel=0.2)


def test_handles_empty_input(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, []).withColumn("source", F.lit("host"))
        ).collect()
        == []
    )
