"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from skytally.operators import graphs
from skytally.operators.communities import find_communities
from skytally.plans import common_sql, network
from tests import brute_force
from tests.comparing import assert_same_rows, connect_duckdb

LINKS_SQL = """(
    SELECT *, origin_airport_iata AS src, destination_airport_iata AS dst FROM flight_history
    WHERE aircraft_id IS NOT NULL AND src <> dst)"""


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_edge_weights(data_dir, select_list):
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {select_list} FROM {LINKS_SQL} GROUP BY ALL")
        .fetchall()
    )
    return {(src, dst): weight for src, dst, weight in rows if weight is not None}


def test_pagerank(spark, data_dir):
    weights = read_edge_weights(data_dir, "src, dst, count(DISTINCT aircraft_id)")
    rows = network.airport_pagerank(spark, data_dir).collect()
    assert {row["airport_iata"]: row["score"] for row in rows} == pytest.approx(
        brute_force.pagerank(weights), rel=1e-7
    )
    for airport, out_flights, _ in rows:
        assert out_flights == sum(
            weight for (src, _), weight in weights.items() if src == airport
        )


def test_shortest_distances(spark, data_dir):
    edge_lengths = read_edge_weights(data_dir, f"src, dst, min({common_sql.ROUTE_KM})")
    out_degrees = Counter(src for src, _ in edge_lengths)
    hub = min(out_degrees, key=lambda airport: (-out_degrees[airport], airport))
    expected = brute_force.shortest_paths(edge_lengths, hub)

    rows = network.shortest_km_from_hub(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(hub, *path) for path in expected.items()]
    )
    for _, airport, km, via in rows:
        assert (
            via is None
            if airport == hub
            else km == pytest.approx(expected[via] + edge_lengths[via, airport])
        )


def test_community_modularity_meets_continent_baseline_and_is_locally_optimal(
    spark, data_dir
):
    weights = read_edge_weights(
        data_dir, "least(src, dst), greatest(src, dst), count(DISTINCT aircraft_id)"
    )
    rows = network.airport_communities(spark, data_dir).collect()
    labels = {row["airport_iata"]: row["community"] for row in rows}
    expected_modularity = brute_force.modularity(weights, labels)

    continents_sql = "SELECT iata, arg_max_null(continent, seq) FROM airports LEFT JOIN countries USING (country) GROUP BY iata"
    continents = dict(connect_duckdb(data_dir).sql(continents_sql).fetchall())
    assert expected_modularity >= brute_force.modularity(
        weights, {airport: continents.get(airport) for airport in labels}
    )
    for airport, strength, label, modularity in rows:
        assert modularity == pytest.approx(expected_modularity)
        assert strength == sum(
            weight for edge, weight in weights.items() if airport in edge
        )
        assert label == min(member for member in labels if labels[member] == label)
        for other_label in set(labels.values()):
            assert (
                brute_force.modularity(weights, labels | {airport: other_label})
                <= expected_modularity + 0.001 + 1e-12
            )


def test_detects_cliques_as_communities(spark):
    cliques = [[f"{group}{member}" for member in range(5)] for group in "abc"]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)] + [
        ("a1", "b1", 1),
        ("b2", "c2", 1),
    ]
    empty_baseline_df = spark.createDataFrame([], "node string, group string")
    labels_df, _ = find_communities(
        spark.createDataFrame(edges, "src string, dst string, weight bigint"),
        empty_baseline_df,
    )
    expected = {node: clique[0] for clique in cliques for node in clique}
    assert dict(labels_df.select("node", "community").collect()) == expected


def test_connected_components_of_long_chains_are_computed_per_key(spark):
    nodes = random.Random(6).sample(range(1000), 200)
    edges = [("whole", *pair) for pair in pairwise(nodes)] + [("loop", 5, 5)]
    edges += [
        ("halves", *pair)
        for half in (nodes[:100], nodes[100:])
        for pair in pairwise(half)
    ]
    expected = [("whole", node, min(nodes)) for node in nodes] + [("loop", 5, 5)]
    expected += [
        ("halves", node, min(half))
        for half in (nodes[:100], nodes[100:])
        for node in half
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "key string, src int, dst int"), ["key"]
    )
    assert_same_rows(components_df.collect(), expected)


def test_hop_counts_when_targets_span_multiple_bitset_words(spark):
    edges = [*pairwise(range(8)), *((7, leaf) for leaf in range(8, 208))]
    expected = [(node, 0, 1) for node in range(8, 208)]
    expected += [
        (node, hops, 1 if hops < 8 - node else 200)
        for node in range(8)
        for hops in range(9 - node)
    ]
    assert_same_rows(
        graphs.count_nodes_by_hops(
            spark.createDataFrame(edges, "src int, dst int")
        ).collect(),
        expected,
    )


def test_finds_roots_in_deep_forest(spark):
    edges = [(0, None), *((node + 1, node) for node in range(40)), (100, 3), (101, 3)]
    expected = [*((node, 0, node) for node in range(1, 41)), (100, 0, 4), (101, 0, 4)]
    assert_same_rows(
        graphs.find_roots(
            spark.createDataFrame(edges, "node int, parent int")
        ).collect(),
        expected,
    )
