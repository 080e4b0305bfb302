from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skytally.llm.frames import store
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LICENCE = generate_text(50, 12)
QUESTION = generate_text(51, 15)
INJECTED_DOCUMENTS = {
    100: generate_text(52, 200),
    101: generate_text(52, 200),
    102: generate_text(52, 199) + " changed",
    103: "too short",
    104: f"{generate_text(53, 30)} {QUESTION.upper().replace('É', 'é')}!",
    105: LICENCE,
    **{110 + n: f"{generate_text(60 + n, 30)}\n{LICENCE}" for n in range(5)},
}


def write_documents(folder, docs):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or None}
        for doc_id, text in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [QUESTION, None]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_produces_expected_output_with_edge_cases_and_clashing_columns(
    spark, tmp_path
):
    data_dir = write_documents(
        tmp_path, [*INJECTED_DOCUMENTS.items(), *make_edge_case_documents()]
    )
    docs_df = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    remaining, dropped_by_stage = dict(INJECTED_DOCUMENTS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, injected_rows = (
            result_df,
            result_df.filter("doc_id BETWEEN 100 AND 199").collect(),
        )
        dropped_by_stage[name], remaining = set(remaining) - {
            row["doc_id"] for row in injected_rows
        }, {row["doc_id"]: row for row in injected_rows}

    assert dropped_by_stage == {
        "quality_rules": {103},
        "line_dedup": {105},
        "near_dedup": {101, 102},
        "decontamination": {104},
    }
    assert [doc_id for doc_id, row in remaining.items() if LICENCE in row["text"]] == [
        114
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in remaining.values())
    assert_columns_preserved(docs_df, replaced=())

    first_pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).filter(
        "start = 0"
    )
    assert Counter(row["doc_id"] for row in first_pieces_df.collect()) == Counter(
        row["doc_id"] for row in docs_df.collect()
    )


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES[1:-1],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_downstream_stages_keep_null_and_empty_texts(spark, tmp_path, name, stage):
    data_dir = write_documents(tmp_path, [(1, None), (2, ""), (None, None)])
    assert (
        stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        ).count()
        == 3
    ), name


@pytest.mark.parametrize(
    "stage, gone",
    [(corpus_pipeline.filter_quality, 103), (corpus_pipeline.dedup_lines, 105)],
)
def test_early_stages_avoid_shuffle_joins(
    spark, tmp_path, no_automatic_broadcast, stage, gone
):
    data_dir = write_documents(tmp_path, INJECTED_DOCUMENTS.items())
    result_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert "SortMergeJoin" not in get_physical_plan(
        result_df
    ) and "ShuffledHashJoin" not in get_physical_plan(result_df)
    assert sorted(row["doc_id"] for row in result_df.collect()) == sorted(
        set(INJECTED_DOCUMENTS) - {gone}
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
