"""Louvain community detection, based on Blondel et al., "Fast unfolding of communities" (2008).

Within this module, a graph stores every edge (src, dst, weight) in both directions, and labels have
the schema (node, strength, community).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.workspace import materialize

# Nodes are updated synchronously. Restricting each sweep to moves into larger communities only, or
# smaller ones only, prevents two nodes from swapping communities indefinitely.
SWEEPS_TO_LARGER = (True, True, False)


def find_communities(
    edges: DataFrame,
    baseline: DataFrame,
    tolerance: float = 0.001,
    min_level_gain: float = 0.01,
) -> tuple[DataFrame, float]:
    """Return community labels and their modularity for the undirected, weighted graph `edges`.

    The modularity is at least that of `baseline`, a (node, group) table in which missing nodes form one
    group, and no single-node move would improve it by more than `tolerance`. Each community is labelled
    with its smallest node. Merging continues level by level while the gain is at least `min_level_gain`.
    """
    reversed_edges = edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"
    )
    graph = materialize(edges.unionByName(reversed_edges))
    labels = materialize(_init_singleton_communities(graph))
    volume = labels.agg(F.sum("strength")).first()[0]
    if not volume:
        return labels, 0.0

    baseline_labels = _label_by_min_node(
        labels.join(baseline, "node", "left").withColumn("community", F.struct("group"))
    )
    baseline_labels = materialize(baseline_labels)
    candidates = [
        _run_louvain(graph, labels, volume, min_level_gain),
        (baseline_labels, _modularity(_contract(graph, baseline_labels), volume)),
    ]
    labels, modularity = _refine_communities(
        graph, *max(candidates, key=lambda candidate: candidate[1]), volume, tolerance
    )
    return _label_by_min_node(labels), modularity


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    strengths = graph.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    return strengths.withColumn("community", F.col("node"))


def _label_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("community").agg(F.min("node").alias("name"))
    return labels.join(min_nodes, "community").select(
        "node", "strength", F.col("name").alias("community")
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its community label."""
    mapping = labels.select(
        F.col("node").alias(node_col), F.col("community").alias("_label")
    )
    return (
        df.join(mapping, node_col).withColumn(node_col, F.col("_label")).drop("_label")
    )


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community into a single node, turning its internal weight into a self-loop."""
    community_edges = _relabel(_relabel(graph, "src", labels), "dst", labels)
    return community_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _modularity(contracted_graph: DataFrame, volume: int) -> float:
    internal_weight = F.sum(
        F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)
    )
    terms = contracted_graph.groupBy("src").agg(
        (internal_weight / volume - F.pow(F.sum("weight") / volume, 2)).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0]


def _find_best_moves(
    graph: DataFrame, labels: DataFrame, volume: int, to_larger: bool | None = None
) -> DataFrame:
    """Add each node's best ``target`` community and the modularity ``gain`` of moving only that node.

    If `to_larger` is None, the community with the lowest total strength is also a candidate, because it
    is the best target among those that a node has no edge to.
    """
    community_sizes = labels.groupBy("community").agg(F.sum("strength").alias("size"))
    node_community_edges = _relabel(
        graph.filter(F.col("src") != F.col("dst")), "dst", labels
    )
    default_targets = [F.col("community")]
    if to_larger is None:
        default_targets.append(
            F.lit(community_sizes.orderBy("size", "community").first()["community"])
        )
    default_edges = labels.select(
        F.col("node").alias("src"), F.explode(F.array(*default_targets)).alias("dst")
    )
    candidates = (
        node_community_edges.unionByName(default_edges.withColumn("weight", F.lit(0)))
        .groupBy(F.col("src").alias("node"), F.col("dst").alias("target"))
        .agg(F.sum("weight").alias("weight"))
        .join(labels, "node")
        .join(community_sizes, "community")
        .join(community_sizes.toDF("target", "target_size"), "target")
    )
    is_current = F.col("target") == F.col("community")
    strength = F.col("strength")
    size_without_node = F.col("target_size") - F.when(is_current, strength).otherwise(0)
    contribution = 2 * (
        F.col("weight") / volume - (strength / volume) * (size_without_node / volume)
    )
    is_allowed = ~is_current
    if to_larger is not None:
        is_allowed &= F.expr("(target_size, target) > (size, community)") == to_larger
    best_move = F.max(
        F.when(is_allowed, F.struct(contribution.alias("worth"), "target"))
    )
    gain = best_move["worth"] - F.max(F.when(is_current, contribution))
    return candidates.groupBy("node", "strength", "community").agg(
        best_move["target"].alias("target"), gain.alias("gain")
    )


def _apply_moves(moves: DataFrame, condition: Column) -> DataFrame:
    community = F.when(condition, F.col("target")).otherwise(F.col("community"))
    return materialize(moves.select("node", "strength", community.alias("community")))


def _run_louvain(
    graph: DataFrame, labels: DataFrame, volume: int, min_level_gain: float
) -> tuple[DataFrame, float]:
    """Move nodes, contract each community into a single node, and repeat on the contracted graph."""
    level_labels, modularity = labels, float("-inf")
    while True:
        for to_larger in SWEEPS_TO_LARGER:
            level_labels = _apply_moves(
                _find_best_moves(graph, level_labels, volume, to_larger),
                F.col("gain") > 0,
            )
        graph = materialize(_contract(graph, level_labels))
        modularity, previous_modularity = _modularity(graph, volume), modularity
        if modularity > previous_modularity:
            labels = _relabel(labels, "community", level_labels)
        if modularity < previous_modularity + min_level_gain:
            return materialize(labels), max(modularity, previous_modularity)
        level_labels = _init_singleton_communities(graph)


def _refine_communities(
    graph: DataFrame,
    labels: DataFrame,
    modularity: float,
    volume: int,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Apply improving moves in batches, falling back to the single best move when they conflict."""
    while True:
        moves = materialize(_find_best_moves(graph, labels, volume))
        best_move = (
            moves.filter(all_not_null("gain")).orderBy(F.desc("gain"), "node").first()
        )
        if best_move is None or best_move["gain"] <= tolerance:
            return labels, modularity
        labels = _apply_moves(moves, F.col("gain") > tolerance / 4)
        batch_modularity = _modularity(_contract(graph, labels), volume)
        single_move_modularity = modularity + best_move["gain"]
        if batch_modularity < single_move_modularity - tolerance / 4:
            labels = _apply_moves(moves, F.col("node") == best_move["node"])
            modularity = single_move_modularity
        else:
            modularity = batch_modularity
