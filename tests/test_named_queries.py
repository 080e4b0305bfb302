"""Test every named query against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skytally.plans.index import QUERIES
from tests.comparing import assert_matches_sql, get_reference_sql

CASES = [
    *(
        (name, dataset)
        for dataset in ("awkward_data", "medium_data")
        for name in QUERIES
        if get_reference_sql(name)
    ),
    *((name, "empty_data") for name in QUERIES),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, empty_data):
    """Run the selected cases concurrently, since a single query on such small tables leaves most cores idle."""

    def check_query(name: str, data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if data_dir == empty_data:
            assert result_df.collect() == []
        else:
            assert_matches_sql(result_df, get_reference_sql(name), data_dir)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(
            check_query, name, request.getfixturevalue(dataset)
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
