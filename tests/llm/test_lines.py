import pytest
from pyspark.sql import functions as F

from skytally.llm.bloom import BROADCAST_BYTES, find_duplicate_candidates
from skytally.llm.lines import drop_repeated_lines
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("first", [min, max])
def test_edge_case_documents_match_brute_force(spark, first):
    min_length_line = "é" * 39 + "z"
    short_line = "é" * 39
    rare_line = generate_text(1, 20)
    docs = make_edge_case_documents() + [
        (100 + n, f"{short_line} \n\t{min_length_line}\r\n{rare_line * (n < 4)}\n")
        for n in range(5)
    ]
    docs += [
        (
            105,
            f"{min_length_line.replace('z', 'Z')}\n{min_length_line.upper()}\n{min_length_line}",
        )
    ]
    result_df = drop_repeated_lines(
        with_clashing_columns(make_documents_df(spark, docs)),
        largest_id_first=first is max,
    )
    rows = result_df.select(
        "doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit(""))
    ).collect()
    assert_same_rows(rows, brute_force.remove_repeated_lines(docs, 40, 5, first))
    assert result_df.filter("text IS NULL").count() == 2
    assert_columns_preserved(result_df, replaced=("n_lines", "n_dropped"))


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    value = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 57_000)
    candidates_df = find_duplicate_candidates(
        session.range(60_000).select(value.alias("value")), "value", broadcast_bytes
    )
    assert ("Broadcast" in get_physical_plan(candidates_df)) == bool(broadcast_bytes)
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("value") < 3000), F.count_if(F.col("value") >= 3000)
    ).first()
    assert true_positives == 20_000 + 4000 and false_positives < 0.01 * 36_000


def test_handles_empty_input_and_rejects_invalid_min_documents(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        drop_repeated_lines(make_documents_df(spark, []), min_documents=1)
