"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import numpy as np
import pytest

from skytally.llm.segments import ExtremeValues, find_maximal_segments
from skytally.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

INSULT = "zorblax quiet you vexwump"


def best_segments(scores, offset=0):
    """Find the shortest maximum-scoring segment by brute force, then recurse on both sides of it."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    segment = (offset + start, offset + stop - 1, sum(scores[start:stop]))
    return [
        *best_segments(scores[:start], offset),
        segment,
        *best_segments(scores[stop:], offset + stop),
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus with 200 near-duplicates of a toxic document containing the benign word "picnic"."""
    docs = [
        (
            n,
            f"{generate_text(n, 40)} {INSULT if n % 5 == 0 else 'quiet you'} {generate_text(-n, 20)}",
        )
        for n in range(1, 300)
    ]
    near_duplicates = [
        (1000 + n, f"{INSULT} picnic {generate_text(0, 200)} {n}") for n in range(200)
    ]
    label_rows = [
        (doc_id, int(INSULT in text)) for doc_id, text in docs + near_duplicates
    ] + [(None, 1), (2, None), (5, 0), (5, 1)]
    return fit_toxicity(
        make_documents_df(spark, docs + near_duplicates + [(None, INSULT), (3, None)]),
        labels(spark, label_rows),
    )


def test_linear_scan_finds_all_maximal_segments_including_ties():
    rng = np.random.default_rng(12)
    for _ in range(300):
        scores = rng.integers(-4, 4, rng.integers(0, 25))
        assert [
            (segment.first, segment.last, segment.score)
            for segment in find_maximal_segments(scores)
        ] == best_segments(scores.tolist())


def test_extreme_value_fit_has_calibrated_false_positive_rate():
    sequences = np.random.default_rng(13).normal(-2, 1, (2000, 300))
    scores = [
        [segment.score for segment in find_maximal_segments(sequence)]
        for sequence in sequences
    ]
    distribution = ExtremeValues.fit(
        sequences.size, sum(map(len, scores)), sum(map(sum, scores))
    )
    false_positive_rate = np.mean(
        [
            distribution.surprise(segment_scores, 300).max(initial=0) >= -np.log(0.1)
            for segment_scores in scores
        ]
    )
    assert (
        0.03 < false_positive_rate < 0.13
        and np.isfinite(distribution.surprise([1e6], 1)).all()
    )


def test_locates_all_toxic_passages_in_long_document(spark, model):
    text = f"é {generate_text(1000, 30_000)} {INSULT.upper()} {generate_text(1001, 30_000)} {INSULT}"
    row = score_toxicity(make_documents_df(spark, [(1, text)]), model).first()
    passages = [
        text.encode()[span["start"] : span["stop"]].decode() for span in row["passages"]
    ]
    assert passages == [INSULT.upper(), INSULT] and row["score"] > 0.5


def test_does_not_flag_edge_case_documents_or_benign_words_from_near_duplicates(
    spark, model
):
    docs = [*make_edge_case_documents(), (20, "a picnic, and another picnic")]
    result_df = score_toxicity(
        with_clashing_columns(make_documents_df(spark, docs)), model
    )
    rows = result_df.collect()
    assert len(rows) == len(docs) and all(
        0 < row["score"] < 0.1 and not row["passages"] for row in rows
    )
    assert_columns_preserved(result_df, replaced=("score", "passages"))


def test_model_without_labels_flags_nothing_and_handles_empty_input(spark):
    empty_model = fit_toxicity(make_documents_df(spark, []), labels(spark, []))
    assert score_toxicity(make_documents_df(spark, [(1, INSULT)]), empty_model).first()[
        "score"
    ] == pytest.approx(0.05)
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
