"""Cluster near-duplicate documents by their word shingle sets, using b-bit MinHash.

Documents that share an LSH band key are candidates. Signatures filter out clearly dissimilar pairs, and the rest
are verified against their full shingle sets. Clusters can be huge, so a bucket's pairs are never materialized:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared only with the bucket's first member. This connects nearly all of a cluster.
3. Bucket members that are still in different components are compared in tiles of bounded size, which emit a
   spanning forest rather than pairs. This recovers edges missed because the first member was dissimilar.
4. A bucket with very many components, such as one caused by common boilerplate, is first split by its members'
   rarest shingles (prefix filtering), which also preserves every edge.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import run_bounds, text_bytes
from skytally.llm.frames import (
    map_chunks,
    map_groups,
    store,
    stored_alone,
    make_text_udf,
    unique_column_name,
    utf8,
)
from skytally.llm.minhash import MinHash
from skytally.llm.words import shingle_sets
from skytally.operators.graphs import connected_components
from skytally.sizing import prepare_for_skew_join

BLOCK_ROWS = 512
BLOCK_BYTES = 16 * 2**20
# Beyond this many blocks of components, tiling a bucket costs more than shuffling its members' shingles.
CROWD_BLOCKS = 16
_SKETCH_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80
    minhash: MinHash = MinHash()

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the signatures are similar enough that their documents could match."""
        return self.minhash.similarity(left, right) >= self.minhash.lowest_estimate(
            self.percent / 100
        )

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty shingle sets meet the Jaccard similarity threshold."""
        intersection_size = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of `docs`.

    ``component_id`` is the smallest doc_id in the connected component, and that document is marked ``kept``. Words
    are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length forms one shingle.
    `block_rows` bounds the tile size.

    A text that is null or has no words matches nothing. Neither does a row with a null id; its component is null
    and it is kept. Rows that share an id are treated as one document, which can match through any of their texts.
    """
    clusters = _assign_clusters(docs, likeness, block_rows)
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `cluster_near_duplicates` keeps, unmodified and deduplicated by id and text."""
    duplicate_ids = (
        cluster_near_duplicates(docs, likeness).filter(~F.col("kept")).select("doc_id")
    )
    dropped_id_col = unique_column_name(docs, "dropped")
    row_number_col = unique_column_name(docs, "copy")
    retained_docs = docs.join(
        duplicate_ids.toDF(dropped_id_col),
        F.col("doc_id") == F.col(dropped_id_col),
        "left_anti",
    )
    dedup_window = Window.partitionBy("doc_id", "text").orderBy("doc_id")
    return (
        retained_docs.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


@stored_alone
def _assign_clusters(
    docs: DataFrame, likeness: SimilarityConfig, block_rows: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), utf8())
    sketch_schema = "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>"
    sketches = store(
        map_chunks(
            texts,
            partial(_compute_sketches, likeness=likeness),
            sketch_schema,
            _SKETCH_BYTES,
        )
    )

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = store(
        valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    exact_matches = valid_sketches.select("digest", F.col("doc_id").alias("src")).join(
        representatives.toDF("digest", "dst"), "digest"
    )
    unique_sketches = store(
        valid_sketches.join(representatives, ["digest", "doc_id"], "left_semi").drop(
            "digest", "n_shingles"
        )
    )

    members = _assign_lsh_buckets(unique_sketches)
    candidates = store(
        members.select(F.explode(F.array("doc_id", "first")).alias("doc_id")).distinct()
    )
    signatures = store(
        unique_sketches.join(candidates, "doc_id", "left_semi")
        .select("doc_id", "signature")
        .distinct()
    )
    doc_shingles = _build_shingle_sets(
        texts.join(candidates, "doc_id", "left_semi"), likeness
    )

    pairs = members.select(
        F.col("doc_id").alias("src"), F.col("first").alias("dst")
    ).distinct()
    # Materialize between the filters: running both UDFs in one stage would double the Python workers per executor.
    pairs = store(
        _filter_candidate_pairs(
            pairs,
            signatures,
            lambda left, right: likeness.plausible(
                _unpack_signatures(left), _unpack_signatures(right)
            ),
        )
    )
    pairs = _filter_candidate_pairs(
        pairs,
        doc_shingles,
        lambda left, right: list(
            map(
                likeness.linked, _unpack_shingle_sets(left), _unpack_shingle_sets(right)
            )
        ),
    )
    components = _compute_components(
        pairs.union(
            exact_matches.filter(F.col("src") != F.col("dst")).select("src", "dst")
        )
    )

    remaining_edges = _find_remaining_edges(
        members, components, signatures, doc_shingles, likeness, block_rows
    )
    partial_clusters = _with_component_labels(
        sketches.select("doc_id", "n_shingles"), "doc_id", components, "part"
    )
    return _with_component_labels(
        partial_clusters, "part", _compute_components(remaining_edges), "component_id"
    ).drop("part")


def _compute_sketches(chunk: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    doc_shingles = shingle_sets(chunk["text"], likeness.shingle_words)
    minima = likeness.minhash.minima(doc_shingles)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(shingles) for shingles in doc_shingles],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
        "signature": [
            signature.tobytes() for signature in likeness.minhash.signatures(minima)
        ],
        "buckets": list(likeness.minhash.band_keys(minima)),
    }


def _build_shingle_sets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    shingle_udf = make_text_udf(
        lambda chunk: [
            shingles.tobytes()
            for shingles in shingle_sets(chunk, likeness.shingle_words)
        ],
        "binary",
    )
    return store(
        texts.distinct().select("doc_id", shingle_udf("text").alias("shingles"))
    )


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return (group, doc_id, first) for each bucket member except the first, which has the smallest id."""
    entries = sketches.select(F.explode("buckets").alias("group"), "doc_id")
    id_ranges = entries.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_buckets = prepare_for_skew_join(
        id_ranges.filter(F.col("first") < F.col("last")).drop("last"), "group"
    )
    return store(
        entries.join(shared_buckets, "group").filter(F.col("doc_id") > F.col("first"))
    )


def _filter_candidate_pairs(
    pairs: DataFrame, values: DataFrame, predicate: Callable[[pa.Array, pa.Array], list]
) -> DataFrame:
    """Return the (src, dst) pairs whose values, looked up in a (doc_id, value) table, satisfy `predicate`."""
    joined = pairs.join(values.toDF("src", "one"), "src").join(
        values.toDF("dst", "other"), "dst"
    )
    return joined.filter(make_text_udf(predicate, "boolean")("one", "other")).select(
        "src", "dst"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return store(connected_components(store(_sparsify_edges(edges))))


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce `edges` to about one per node while preserving the connected components.

    Each bucket and tile containing a document adds an edge from it to one of a few small ids. The document keeps
    only the edge to its smallest neighbour. Its other neighbours are connected to that one instead, and the
    resulting edges are deduplicated across documents.
    """
    adjacency = edges.groupBy("src").agg(
        F.collect_set("dst").alias("ends"), F.min("dst").alias("dst")
    )
    sources = F.array_append(F.array_remove("ends", F.col("dst")), F.col("src"))
    return adjacency.select(F.explode(sources).alias("src"), "dst").distinct()


def _with_component_labels(
    df: DataFrame, node_col: str, components: DataFrame, label_col: str
) -> DataFrame:
    """Add the component id of `node_col` to `df` as `label_col`. An isolated node is its own component."""
    joined = df.join(components.toDF(node_col, label_col), node_col, "left")
    return joined.select(*df.columns, F.coalesce(label_col, node_col).alias(label_col))


def _find_remaining_edges(
    members: DataFrame,
    components: DataFrame,
    signatures: DataFrame,
    doc_shingles: DataFrame,
    likeness: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Find edges between `components` that were missed by comparing only with each bucket's first member.

    Potential matches are first clustered by signature alone. Full shingle sets are then shuffled only to those
    candidate clusters, instead of to each of a document's many buckets.
    """

    def build_forest(grouped: DataFrame) -> DataFrame:
        kernel = partial(_build_spanning_forest, likeness=likeness)
        return map_groups(
            _assign_tiles(store(grouped.join(signatures, "doc_id")), block_rows),
            kernel,
            "src long, dst long",
        )

    labelled_members = store(
        _with_component_labels(members.drop("first"), "doc_id", components, "component")
    )
    candidate_edges = build_forest(
        _split_oversized_groups(
            labelled_members, doc_shingles, likeness.percent, CROWD_BLOCKS * block_rows
        )
    )
    clusters = _with_component_labels(
        _compute_components(candidate_edges).toDF("doc_id", "group"),
        "doc_id",
        components,
        "component",
    )
    return build_forest(clusters.join(doc_shingles, "doc_id"))


def _split_oversized_groups(
    members: DataFrame, doc_shingles: DataFrame, percent: int, max_components: int
) -> DataFrame:
    """Replace each group that has more than `max_components` components with groups that share a rare shingle.

    This is prefix filtering. Matching sets share at least `percent`% of each set, so under a global shingle order
    their prefixes of just over (100 - `percent`)% must overlap. Ordering rarest first keeps the new groups small.
    """
    component_counts = members.groupBy("group").agg(
        F.count_distinct("component").alias("components")
    )
    oversized_groups = store(
        component_counts.filter(F.col("components") > max_components)
    )
    if oversized_groups.isEmpty():
        return members
    unpack_udf = make_text_udf(
        lambda packed: [
            shingle_set.view(np.int64) for shingle_set in _unpack_shingle_sets(packed)
        ],
        "array<long>",
    )
    member_shingles = (
        members.join(oversized_groups, "group", "left_semi")
        .drop("group")
        .distinct()
        .join(doc_shingles, "doc_id")
    )
    set_hash = F.xxhash64("shingles").alias("set")
    set_size = (F.length("shingles") / 8).alias("size")
    shingle = F.explode(unpack_udf("shingles")).alias("group")
    shingles = store(
        member_shingles.select("doc_id", "component", set_hash, set_size, shingle)
    )

    with_counts = shingles.join(
        prepare_for_skew_join(shingles.groupBy("group").count(), "group"), "group"
    )
    rarity_rank = (
        F.dense_rank().over(
            Window.partitionBy("doc_id", "set").orderBy("count", "group")
        )
        - 1
    )
    prefix_filter = (100 * F.col("rarer") <= (100 - percent) * F.col("size")) & (
        F.col("count") > 1
    )
    regrouped = (
        with_counts.withColumn("rarer", rarity_rank)
        .filter(prefix_filter)
        .select(members.columns)
    )
    return members.join(oversized_groups, "group", "left_anti").unionByName(regrouped)


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split each ``group`` into tiles of two blocks, so that any two members of different components share a tile.

    Blocks of a group's largest component are never paired with each other, so comparing one outlier against a
    huge component has linear rather than quadratic cost. Groups with a single component are dropped.
    """
    row_bytes = F.length("shingles") if "shingles" in members.columns else F.lit(0)
    component_bytes = F.sum(
        F.greatest(row_bytes, F.lit(BLOCK_BYTES // block_rows))
    ).alias("load")
    by_group = (
        members.groupBy("group", "component").agg(component_bytes).groupBy("group")
    )
    totals = by_group.agg(
        F.sum("load").alias("total"),
        F.max(F.struct("load", "component")).alias("largest"),
    )
    layout = totals.filter(F.col("total") > F.col("largest.load")).select(
        "group",
        F.col("largest.component").alias("largest"),
        F.ceil(F.col("largest.load") / BLOCK_BYTES).alias("large_blocks"),
        F.ceil((F.col("total") - F.col("largest.load")) / BLOCK_BYTES).alias(
            "other_blocks"
        ),
    )

    def hash_to_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), num_blocks)

    in_largest = F.col("component") == F.col("largest")
    large_blocks = F.col("large_blocks")
    other_blocks = F.col("other_blocks")
    block_id = F.when(in_largest, other_blocks + hash_to_block(large_blocks)).otherwise(
        hash_to_block(other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_largest, other_blocks).otherwise(other_blocks + large_blocks) - 1,
    )
    replicated = members.join(
        prepare_for_skew_join(layout, "group"), "group"
    ).withColumn("partner", F.explode(paired_blocks))
    tile_id = F.xxhash64(
        "group",
        F.least(block_id, F.col("partner")),
        F.greatest(block_id, F.col("partner")),
    )
    return (
        replicated.filter(F.col("partner") != block_id)
        .withColumn("group", tile_id)
        .select(*members.columns)
    )


def _build_spanning_forest(batch: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    """Build a spanning forest of each tile's cross-component matches, as edges from each node to its root.

    With a ``shingles`` column, matches are verified exactly and edges connect whole components. Otherwise, any pair
    that passes the signature filter is a match, and connects only those two documents.
    """
    components = batch["component"].to_numpy()
    signatures = _unpack_signatures(batch["signature"])
    doc_shingles = (
        _unpack_shingle_sets(batch["shingles"])
        if "shingles" in batch.schema.names
        else None
    )
    nodes = components if doc_shingles else batch["doc_id"].to_numpy()
    roots = nodes.copy()
    for start, stop in pairwise(run_bounds(batch["group"].to_numpy()).tolist()):
        tile_roots = roots[start:stop]
        for i in range(start, stop - 1):
            remaining = slice(i + 1, stop)
            candidates = (
                i
                + 1
                + np.flatnonzero(
                    (roots[remaining] != roots[i])
                    & (components[remaining] != components[i])
                )
            )
            if not len(candidates):
                continue
            for j in candidates[
                likeness.plausible(signatures[i], signatures[candidates])
            ].tolist():
                if roots[j] != roots[i] and (
                    not doc_shingles
                    or likeness.linked(doc_shingles[i], doc_shingles[j])
                ):
                    min_root, max_root = sorted((roots[i], roots[j]))
                    tile_roots[tile_roots == max_root] = min_root
    return {"src": nodes[roots < nodes], "dst": roots[roots < nodes]}


def _unpack_signatures(signatures: pa.Array) -> np.ndarray:
    return text_bytes(signatures)[0].view(np.uint64).reshape(len(signatures), -1)


def _unpack_shingle_sets(packed_sets: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(packed_sets)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)
