"""All credentials in this module are fake test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.secret_scan import find_secrets, max_window_entropy
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    with_clashing_columns,
)

HIGH_ENTROPY_TOKEN = "q7Zk2Lw9Xb4Rt8Yp1Nc6Vh3Jm5Gd0FsU"


def test_patterns_match_brute_force_on_edge_case_and_secret_dense_texts(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        ": ",
        *"=\"' \n😀",
        "AKIA",
        "Z9" * 7,
        "c0ffee" * 2,
    ]
    docs = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(parts, k=60))) for n in range(200)
    ]
    docs += [
        (400, "token=short token=" + "c0ffee" * 3),
        (401, "é secret: 'AKIA" + "Z9" * 7 + "' "),
    ]
    docs += [(402, ("c0ffee" * 3 + " ") * 20_000)]
    result_df = find_secrets(
        with_clashing_columns(make_documents_df(spark, docs)), classes=()
    )
    actual = [
        (row["doc_id"], list(map(tuple, row["secrets"]))) for row in result_df.collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, brute_force.find_secrets_by_pattern(text)) for doc_id, text in docs],
    )
    assert dict(actual)[400] == [("assign", 18, 36), ("hex", 18, 36)]
    assert_columns_preserved(result_df, replaced=("secrets",))


def test_assignment_span_starts_at_keyword_but_detection_depends_on_value(
    spark, tmp_path
):
    expected_spans = {
        "token=short token=" + "c0ffee" * 3: "assign:12:36,hex:18:36",
        '😀 "API_Key" : \'AKIA' + "Z9" * 7 + "'": "assign:3:33,access:15:33",
        "password = " + "x" * 12: "assign:0:23",
        "password = " + "x" * 11: "",
        None: "",
    }
    make_documents_df(spark, list(enumerate(expected_spans))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.secret_scan(spark, str(tmp_path))
        .select("doc_id", "spans", "base_sha256")
        .collect()
    )
    assert_same_rows(
        rows,
        [
            (n, spans, brute_force.sha256(spans))
            for n, spans in enumerate(expected_spans.values())
        ],
    )


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(4)
    values = [
        "".join(rng.choices(string.hexdigits[: 1 + n % 22], k=1 + n))
        for n in range(120)
    ]
    entropy_df = make_documents_df(spark, list(enumerate(values))).select(
        "text", max_window_entropy(F.col("text"), string.hexdigits, 12)
    )
    for value, entropy in entropy_df.collect():
        assert entropy == pytest.approx(brute_force.peak_entropy(value, 12), abs=1e-5)


def test_detects_high_entropy_strings_inside_padding_unless_allow_listed(spark):
    expected_spans = {
        f"é {HIGH_ENTROPY_TOKEN}.": [("entropy_base64", 2, 34)],
        "x" * 200 + HIGH_ENTROPY_TOKEN + "x" * 200: [("entropy_base64", 0, 432)],
        "9F3A7C1E5B08D264F1A9C37E0B": [("entropy_hex", 0, 26)],
        "z1" * 30: [],
        "TheQuickBrownFoxJumpsOverTheLazyDog": [],
        "9f3a7c1e-5b08-d264-f1a9-c37e0b5d8264": [],
        f"sha256-{HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN}EXAMPLE": [],
    }
    docs_df = make_documents_df(spark, list(enumerate(expected_spans)))
    assert {
        row["text"]: list(map(tuple, row["secrets"]))
        for row in find_secrets(docs_df).collect()
    } == expected_spans
    assert (
        find_secrets(docs_df, allow_list=())
        .filter("text LIKE 'sha256%'")
        .first()["secrets"]
    )


def test_scan_avoids_shuffles_and_python_udfs_and_handles_empty_input(
    spark, small_data
):
    plan = get_physical_plan(
        find_secrets(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert find_secrets(make_documents_df(spark, [])).collect() == []
