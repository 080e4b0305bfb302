"""Compare the queries with their reference SQL on a realistic corpus and an edge-case corpus."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, generate_text

QUERY_NAMES = [
    "quality_rules",
    "substring_dedup",
    "near_dedup",
    "line_dedup",
    "decontamination",
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        [text for _, text in make_edge_case_documents()]
        + ["junk"] * 30
        + [generate_text(20, 30)]
    )
    sources = [None, *(f"host{n % 4}" for n in range(len(texts) - 32)), *["spam"] * 31]
    documents = {"doc_id": range(len(texts)), "text": texts, "source": sources}
    items = {
        "item_id": [2, 10, 10, None, 3, 4],
        "text": [
            generate_text(1, 14),
            generate_text(1, 30),
            "SPAM, eggs",
            "word",
            None,
            "?",
        ],
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return str(data_dir)


def answer(sql, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    with ThreadPoolExecutor(1) as pool:
        expected_future = pool.submit(
            answer, getattr(queries_sql, name.upper()), data_dir
        )
        actual = getattr(queries, name)(spark, data_dir).toArrow()
        expected = expected_future.result()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
