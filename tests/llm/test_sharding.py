from collections import defaultdict
from itertools import accumulate

import pytest

from skytally.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)


def collect_shards(df):
    shards = defaultdict(list)
    for row in df.select("doc_id", "text", "size", "shard", "slot").collect():
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shard_boundaries_meet_tolerance_with_skewed_input(spark):
    docs = [
        (n, "the same" if n % 3 == 0 else generate_text(n, 1 + n % 2))
        for n in range(9000)
    ]
    shards = collect_shards(
        assign_shards(make_documents_df(spark, docs), 7, tolerance=0.002, cell_digits=1)
    )
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(7)]
    target_size = sum(sizes) / 7
    assert all(
        abs(cumulative_size - (shard + 1) * target_size) <= 0.002 * target_size
        for shard, cumulative_size in enumerate(accumulate(sizes))
    )


def test_edge_case_shard_assignments_are_independent_of_input_partitioning(spark):
    docs = make_edge_case_documents()
    result_df = assign_shards(with_clashing_columns(make_documents_df(spark, docs)), 32)
    rows = [row for shard in collect_shards(result_df).values() for row in shard]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*doc, len((doc[1] or "").encode()) + 1) for doc in docs],
    )
    assert_same_rows(
        assign_shards(make_documents_df(spark, docs[::-1], partitions=1), 32).collect(),
        rows,
    )
    assert len({row["shard"] for row in rows if row["text"] == docs[4][1]}) == 1
    assert_columns_preserved(result_df, replaced=("size", "shard", "slot"))


def test_shuffles_once_without_python_udfs_and_partitions_output_by_shard(
    spark, small_data, tmp_path
):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    plan = get_physical_plan(assign_shards(docs_df, 4))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "RDD" not in plan
    )
    write_shards(docs_df, f"{tmp_path}/shards", 4)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(docs_df.columns).collect(),
        docs_df.collect(),
    )


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)
