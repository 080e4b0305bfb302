"""Iterative graph algorithms on edge DataFrames with ``src`` and ``dst`` columns. All run until convergence.

State is checkpointed to shared storage every few iterations to truncate lineage and survive executor loss.
Self-loops carry each node's state to the next iteration, so an iteration reads the state only once.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.sizing import broadcast_if_small, prepare_for_skew_join
from skytally.workspace import materialize

STEPS_PER_WRITE = 5
PAGERANK_STEPS_PER_WRITE = 10


def get_nodes(edges: DataFrame, *keys: str) -> DataFrame:
    return edges.select(
        *keys, F.explode(F.array("src", "dst")).alias("node")
    ).distinct()


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop, flagged ``stay``, to every node and materialize the result for repeated joins."""
    self_loops = get_nodes(edges).select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(True).alias("stay"),
    )
    original_edges = edges.withColumn("stay", F.lit(False))
    return broadcast_if_small(
        materialize(original_edges.unionByName(self_loops, allowMissingColumns=True))
    )


def _propagate_state(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Send each node's state along its outgoing edges. In the result, ``node`` is the destination."""
    return (
        state.withColumnRenamed("node", "src")
        .join(edges, "src")
        .withColumnRenamed("dst", "node")
    )


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], steps_per_write: int = 1
) -> DataFrame:
    """Apply `step` until no row is flagged as ``changed``."""
    while True:
        for _ in range(steps_per_write):
            state = step(state)
        state = materialize(state)
        if state.filter("changed").isEmpty():
            return state.drop("changed")


def bellman_ford(
    sources: DataFrame, edges: DataFrame, candidate_value: Column
) -> DataFrame:
    """Compute the minimum ``value`` of every ``node`` reachable from `sources` using Bellman-Ford.

    `candidate_value` computes a value for an edge's ``dst``, or null, from the edge and the ``value`` of its ``src``.
    """
    edges_with_loops = _with_self_loops(edges)
    is_self_loop = F.col("stay")
    min_value = F.min("offer")
    aggregates = [
        min_value.alias("value"),
        (~min_value.eqNullSafe(F.min(F.when(is_self_loop, F.col("offer"))))).alias(
            "changed"
        ),
    ]
    message = F.when(is_self_loop, F.col("value")).when(
        F.col("changed"), candidate_value
    )

    def relax_edges(state: DataFrame) -> DataFrame:
        messages = (
            _propagate_state(state, edges_with_loops)
            .withColumn("offer", message)
            .filter(all_not_null("offer"))
        )
        return messages.groupBy("node").agg(*aggregates)

    return _iterate_until_converged(
        sources.withColumn("changed", F.lit(True)), relax_edges, STEPS_PER_WRITE
    )


def count_nodes_by_hops(edges: DataFrame) -> DataFrame:
    """Return (node, hops, reached), counting the nodes exactly ``hops`` edges away. Hop 0 is the node itself.

    Uses multi-source breadth-first search. Each row packs 64 targets into a bitmask, which avoids
    one row per node pair (Then et al., "The More the Merrier", VLDB 2014).
    """
    reversed_edges = _with_self_loops(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    indexed_nodes = materialize(
        get_nodes(edges).withColumn("number", F.monotonically_increasing_id())
    )
    initial_state = indexed_nodes.select(
        "node",
        F.shiftright("number", 6).alias("word"),
        F.expr("shiftleft(1L, int(number % 64))").alias("bits"),
        F.array(F.lit(1)).alias("gains"),
        F.lit(True).alias("changed"),
    )
    is_self_loop = F.col("stay")
    reached_mask = F.bit_or("bits")
    new_node_count = F.bit_count(reached_mask) - F.max(
        F.when(is_self_loop, F.bit_count("bits")).otherwise(0)
    )
    zero_counts = F.array_repeat(F.lit(0), F.max(F.size("gains")))
    counts_by_hop = F.array_append(
        F.coalesce(F.max(F.when(is_self_loop, F.col("gains"))), zero_counts),
        new_node_count,
    )

    def expand_frontier(state: DataFrame) -> DataFrame:
        grouped_messages = (
            _propagate_state(state, reversed_edges)
            .filter(is_self_loop | F.col("changed"))
            .groupBy("node", "word")
        )
        return grouped_messages.agg(
            reached_mask.alias("bits"),
            counts_by_hop.alias("gains"),
            (new_node_count > 0).alias("changed"),
        )

    counts_by_word = _iterate_until_converged(
        initial_state, expand_frontier, STEPS_PER_WRITE
    ).select("node", F.posexplode("gains").alias("hops", "gain"))
    return (
        counts_by_word.filter(F.col("gain") > 0)
        .groupBy("node", "hops")
        .agg(F.sum("gain").alias("reached"))
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return PageRank as (node, score) for edges with a ``weight``, converged to the relative `tolerance`.

    Solving x = 1 + damping * P'x and normalizing x to sum to 1 accounts for dangling nodes.
    The iterates are extrapolated between checkpoints, which saves about two thirds of the iterations.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_weight = F.col("weight") / F.col("leaving") * damping
    edges_with_loops = _with_self_loops(
        edges.join(out_weights, "src").select(
            "src", "dst", transition_weight.alias("share")
        )
    )

    current_score = F.element_at("iterates", -1)
    previous_score = F.element_at("iterates", -2)
    next_score = F.sum(
        F.when(F.col("stay"), 1.0).otherwise(F.col("share") * current_score)
    )
    updated_iterates = F.array_append(
        F.first(F.when(F.col("stay"), F.col("iterates")), ignorenulls=True), next_score
    )
    state, estimate = get_nodes(edges), F.lit(1.0)
    last_error = float("inf")
    while True:
        state = state.select("node", F.array(estimate).alias("iterates"))
        for _ in range(PAGERANK_STEPS_PER_WRITE):
            state = (
                _propagate_state(state, edges_with_loops)
                .groupBy("node")
                .agg(updated_iterates.alias("iterates"))
            )
        state = materialize(state)
        delta = F.abs(current_score - previous_score)
        unconverged_count, error, total_score, gram_matrix = state.agg(
            F.count_if(delta > current_score * tolerance),
            F.sum(delta),
            F.sum(current_score),
            _difference_gram_matrix(),
        ).first()
        if not unconverged_count:
            return state.select(
                "node", (current_score / F.lit(total_score)).alias("score")
            )
        # Plain iteration always converges, so fall back to it permanently if extrapolation ever does worse.
        should_extrapolate = error < last_error * damping**PAGERANK_STEPS_PER_WRITE
        estimate, last_error = (
            (_extrapolate_iterates(np.array(gram_matrix)), error)
            if should_extrapolate
            else (current_score, 0.0)
        )


def _difference_gram_matrix() -> Column:
    """Aggregate to the Gram matrix (pairwise inner products) of the differences between successive iterates."""
    differences = [
        f"(iterates[{i + 1}] - iterates[{i}])" for i in range(PAGERANK_STEPS_PER_WRITE)
    ]
    rows = (
        ", ".join(f"sum({min(a, b)} * {max(a, b)})" for b in differences)
        for a in differences
    )
    return F.array(*(F.expr(f"array({row})") for row in rows))


def _extrapolate_iterates(gram_matrix: np.ndarray) -> Column:
    """Return the weighted sum of iterates that minimizes the residual (reduced rank extrapolation; Sidi, 2008)."""
    norms = np.sqrt(np.diag(gram_matrix))
    regularized_matrix = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(
        len(norms)
    )
    weights = np.linalg.solve(regularized_matrix, 1 / norms) / norms
    return sum(
        F.col("iterates")[i + 1] * float(weight)
        for i, weight in enumerate(weights / weights.sum())
    )


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return (`keys`, node, component), labelling each component with its smallest node.

    Each `keys` group is treated as a separate graph.

    Alternates the large-star and small-star operations, so even a long chain needs only about log n
    iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Reads `edges` repeatedly.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")

    def get_min_neighbours(pairs: DataFrame, join_key: str) -> DataFrame:
        return prepare_for_skew_join(
            pairs.groupBy(*keys, high.alias(join_key)).agg(F.min("low").alias("least")),
            join_key,
        )

    def contract_stars(pairs: DataFrame) -> DataFrame:
        large_star = pairs.join(
            get_min_neighbours(pairs, "low"), [*keys, "low"], "left"
        ).select(
            *keys,
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            all_not_null(min_neighbour).alias("changed"),
        )
        small_star = large_star.join(
            get_min_neighbours(large_star, "high"), [*keys, "high"]
        )
        grouped_edges = small_star.groupBy(
            *keys,
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        return grouped_edges.agg(
            F.max(F.col("changed") | (low != min_neighbour)).alias("changed")
        )

    oriented_edges = edges.select(
        *keys,
        F.greatest("src", "dst").alias("high"),
        F.least("src", "dst").alias("low"),
    )
    stars = _iterate_until_converged(
        oriented_edges.filter(high > low), contract_stars
    ).withColumnRenamed("high", "node")
    labelled_nodes = get_nodes(edges, *keys).join(stars, [*keys, "node"], "left")
    return labelled_nodes.select(
        *keys, "node", F.coalesce(low, F.col("node")).alias("component")
    )


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return (node, root, depth) for a (node, parent) forest. Pointer jumping doubles the distance covered each step."""

    def jump_pointers(state: DataFrame) -> DataFrame:
        ancestors = state.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "changed").alias("above"),
        )
        active_nodes = (
            state.filter("changed")
            .join(ancestors, "root", "left")
            .select(
                "node",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                F.col("above.changed").eqNullSafe(True).alias("changed"),
            )
        )
        # Nodes whose root is resolved skip the join, where a large tree's root would be a hot key.
        return active_nodes.unionByName(state.filter(~F.col("changed")))

    initial_state = parent_links.filter(all_not_null("parent")).selectExpr(
        "node", "parent AS root", "1 AS depth", "true AS changed"
    )
    return _iterate_until_converged(initial_state, jump_pointers)
