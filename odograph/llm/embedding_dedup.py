"""Exact near-duplicate detection for embeddings, using dual cover tree traversal.

Identical vectors are deduplicated, then partitioned into cells by their nearest centre, with the
centres chosen to be far apart. The cells form the top level of the tree, and large cells are split
into blocks of bounded size. Each block builds its own subtree. Two blocks are compared in a task
only if their cells' covering radii allow a link. Blocks are shuffled in bundles, so a tree is
replicated once per bundle it is compared with rather than once per block.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import cover_tree
from odograph.llm.cover_tree import TOLERANCE, CoverTree, Level, cosine_to_chord
from odograph.llm.ragged import union_components, lengths_to_offsets
from odograph.llm.tasks import WorkerCached, repartition_without_coalescing
from odograph.operators.graphs import connected_components, relabel_nodes
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import Checkpoint, save

MAX_CELLS = 1024
# Vectors sampled per cell when choosing centres. Centres affect partitioning, never the result.
SAMPLES_PER_CELL = 4
# Approximate limit on vector bytes per bundle, with a minimum of one block. A task holds two bundles.
BUNDLE_BYTES = 64 * 2**20

_CELL_KEY = ["size", "cell"]


def group_similar_embeddings(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.9,
    block_vectors: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    No link is missed. Each connected component is labelled with its smallest id, and rows with that
    id are marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other. A row with
    a null id never labels a component and is always kept. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), vector)
    rows = rows.withColumn(
        "digest",
        F.when(_is_valid_vector(F.col("vector")), _hash_vector(F.col("vector"))),
    )
    by_vector = rows.filter(F.isnotnull("digest")).groupBy("digest", "vector")
    distinct_vectors = by_vector.agg(
        F.count("*").alias("copies"), F.min("id").alias("id")
    )
    nodes = save(distinct_vectors.withColumn("node", F.monotonically_increasing_id()))

    links = save(_links(nodes, min_cosine, block_vectors)).rows
    edges = links.filter("node != linked").select("node", "linked", "linked")
    members = relabel_nodes(
        nodes.rows.select("digest", "id", "node", F.col("node").alias("component")),
        connected_components(edges.toDF("src", "dst", "place")),
        "component",
    )
    component_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    degrees = links.groupBy("node").agg((F.sum("partners") - 1).alias("n_links"))
    results = lookup_join(
        members.join(degrees, "node"), component_ids, ["component"]
    ).drop("id")

    component_id = F.coalesce("component_id", "id")
    return lookup_join(rows.drop("vector"), results, ["digest"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector."""
    return F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )


def _links(nodes: Checkpoint, min_cosine: float, block_vectors: int) -> DataFrame:
    """Return partial neighbour counts (``partners``) and a connected node (``linked``) per ``node``.

    A node may have several rows. The sum of its counts includes the node itself.
    """
    n_cells = min(MAX_CELLS, math.ceil(nodes.count / block_vectors))
    sample = (
        nodes.rows.orderBy("digest")
        .limit(n_cells * SAMPLES_PER_CELL)
        .select("vector")
        .toArrow()
    )
    centres = _select_farthest_centres(sample["vector"].combine_chunks())
    cell_stats, trees = _build_block_trees(nodes.rows, centres, block_vectors)

    # Replicate each tree for every pairing of its bundle with a bundle that holds a candidate cell.
    n_cores = nodes.rows.sparkSession.sparkContext.defaultParallelism
    candidate_cells = _find_candidate_cells(
        _assign_bundles(cell_stats.rows, block_vectors, n_cores), centres, min_cosine
    )
    replicated_trees = (
        lookup_join(trees.select("block.*", "tree"), candidate_cells, _CELL_KEY)
        .select(
            "size",
            "cell",
            "in_reach",
            "tree",
            _bundle_id(F.col("part")),
            F.inline("visits"),
        )
        .withColumn("other", F.explode(F.sequence("first", "last")))
        .withColumn("meeting", F.sort_array(F.array("bundle", "other")))
        .drop("first", "last", "other")
    )
    by_bundle_pair = repartition_without_coalescing(
        replicated_trees, "size", "meeting"
    ).groupBy("size", "meeting")
    return by_bundle_pair.applyInArrow(
        lambda bundle_pair: _compare_bundles(bundle_pair, min_cosine),
        "node long, partners long, linked long",
    )


def _build_block_trees(
    nodes: DataFrame, centres: dict[int, np.ndarray], block_vectors: int
) -> tuple[Checkpoint, DataFrame]:
    """Return each cell's covering ``radius`` and number of ``blocks``, and each block's ``tree``."""
    assigned = save(
        nodes.select("node", "copies", "vector").mapInArrow(
            partial(_assign_cells, WorkerCached(nodes.sparkSession, centres)),
            "node long, copies long, vector array<double>, size long, cell long, reach double",
        )
    )
    n_blocks = F.ceil(F.count("*") / block_vectors).alias("blocks")
    cell_stats = save(
        assigned.rows.groupBy(*_CELL_KEY).agg(F.max("reach").alias("radius"), n_blocks)
    )
    block = F.struct(*_CELL_KEY, F.pmod(F.xxhash64("node"), "blocks").alias("part"))
    blocks = lookup_join(assigned.rows, cell_stats, _CELL_KEY).withColumn(
        "block", block
    )
    schema = "block struct<size: long, cell: long, part: long>, tree binary"
    trees = save(
        repartition_without_coalescing(blocks, "block")
        .groupBy("block")
        .applyInArrow(_build_block_tree, schema)
    )
    assigned.free()
    return cell_stats, trees.rows


def _assign_bundles(
    cell_stats: DataFrame, block_vectors: int, n_cores: int
) -> Checkpoint:
    """Add each cell's ``first_block`` index and the number of blocks ``per_bundle``.

    Bundles are as large as memory allows while still leaving about two bundle pairs per core.
    """
    by_dimension = Window.partitionBy("size")
    memory_limit = F.floor(BUNDLE_BYTES / (8 * block_vectors * F.col("size")))
    parallelism_limit = F.ceil(
        F.sum("blocks").over(by_dimension) / math.sqrt(4 * n_cores)
    )
    first_block = F.sum("blocks").over(by_dimension.orderBy("cell")) - F.col("blocks")
    blocks_per_bundle = F.greatest(F.least(memory_limit, parallelism_limit), F.lit(1))
    return save(
        cell_stats.withColumns(
            {"first_block": first_block, "per_bundle": blocks_per_bundle}
        )
    )


def _bundle_id(part: Column) -> Column:
    return F.floor((F.col("first_block") + part) / F.col("per_bundle")).alias("bundle")


def _find_candidate_cells(
    cell_stats: Checkpoint, centres: dict[int, np.ndarray], min_cosine: float
) -> DataFrame:
    """For each cell, list the cells not pruned by covering radius (``in_reach``), including itself.

    ``visits`` holds disjoint ranges, ``first`` to ``last``, of the bundles containing those cells.
    """
    centre_distances = cell_stats.rows.selectExpr(
        "size", "cell", "cell AS other_cell", "0D AS gap"
    )
    for dim, points in centres.items():
        cell, other = np.nonzero(~np.eye(len(points), dtype=bool))
        columns = [
            np.full(len(cell), dim),
            cell,
            other,
            cosine_to_chord(points @ points.T)[cell, other],
        ]
        centre_distances = centre_distances.union(
            centre_distances.sparkSession.createDataFrame(
                pa.table(columns, centre_distances.columns)
            )
        )

    other_cells = cell_stats.rows.select(
        "size",
        F.col("cell").alias("other_cell"),
        F.col("radius").alias("other_radius"),
        _bundle_id(F.lit(0)).alias("first"),
        _bundle_id(F.col("blocks") - 1).alias("last"),
    )
    pairs = lookup_join(
        lookup_join(centre_distances, cell_stats, _CELL_KEY),
        other_cells,
        ["size", "other_cell"],
    )
    lower_bound = F.col("gap") - F.col("radius") - F.col("other_radius")
    previous_end = F.lag("last").over(
        Window.partitionBy(*_CELL_KEY).orderBy("other_cell")
    )
    bundle_range = F.when(F.col("first") <= F.col("last"), F.struct("first", "last"))
    return (
        pairs.filter(lower_bound <= float(cosine_to_chord(min_cosine)) + TOLERANCE)
        .withColumn("first", F.greatest("first", previous_end + 1))
        .groupBy(*_CELL_KEY, "first_block", "per_bundle")
        .agg(
            F.collect_list("other_cell").alias("in_reach"),
            F.collect_list(bundle_range).alias("visits"),
        )
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the corresponding unit vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        mask = dims == dim
        yield mask, _normalise(
            vectors.filter(mask).flatten().to_numpy().reshape(-1, dim)
        )


def _normalise(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    points = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _select_farthest_centres(sample: pa.Array) -> dict[int, np.ndarray]:
    """Select centres by farthest-point sampling, keyed by vector dimension."""
    centres = {}
    for _, points in _group_by_dimension(sample):
        selected = []
        max_similarity = np.full(len(points), -1.0)
        for _ in range(math.ceil(len(points) / SAMPLES_PER_CELL)):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(max_similarity, points @ points[selected[-1]])
        centres[points.shape[1]] = points[selected]
    return centres


def _assign_cells(
    centres: WorkerCached[dict[int, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, points in _group_by_dimension(batch["vector"]):
            dim = points.shape[1]
            # Vectors of a dimension missing from the sample fall back to a single cell.
            cosines = points @ centres.get().get(dim, np.eye(1, dim)).T
            yield (
                batch.filter(mask)
                .append_column("size", pa.repeat(dim, len(points)))
                .append_column("cell", pa.array(cosines.argmax(axis=1)))
                .append_column("reach", pa.array(cosine_to_chord(cosines.max(axis=1))))
            )


def _build_block_tree(block: pa.Table) -> pa.Table:
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    order, _, levels = cover_tree.build_cover_tree(_normalise(vectors))
    nodes, counts = (block[name].to_numpy()[order] for name in ("node", "copies"))
    payload = (
        nodes,
        counts,
        order,
        _downcast_if_lossless(vectors[order]),
        [tuple(level) for level in levels],
    )
    return pa.table({"block": block["block"][:1], "tree": [pickle.dumps(payload)]})


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to float32 if no precision is lost."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _deserialise_tree(
    packed: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    nodes, counts, order, vectors, levels = pickle.loads(packed.as_buffer())
    points = _normalise(vectors.astype(np.float64))
    return nodes, counts, CoverTree(order, points, [Level(*level) for level in levels])


def _candidate_tree_pairs(bundle_pair: pa.Table) -> Iterator[tuple[int, int]]:
    """Yield row indices of tree pairs to compare: one from each bundle, in candidate cells."""
    bundle_ids = bundle_pair["meeting"][0].as_py()
    trees = bundle_pair.select(["bundle", "cell", "in_reach"]).to_pylist()
    for (a, left), (b, right) in combinations_with_replacement(enumerate(trees), 2):
        if (
            sorted([left["bundle"], right["bundle"]]) == bundle_ids
            and right["cell"] in left["in_reach"]
        ):
            yield a, b


def _compare_bundles(bundle_pair: pa.Table, min_cosine: float) -> pa.Table:
    """Count links and label components between two bundles, or within one, without an edge list."""
    nodes, counts, trees = zip(*map(_deserialise_tree, bundle_pair["tree"]))
    offsets = lengths_to_offsets(np.array([len(tree_nodes) for tree_nodes in nodes]))
    nodes, prefix_counts = np.concatenate(nodes), lengths_to_offsets(
        np.concatenate(counts)
    )

    # Accumulate range updates in difference arrays: each point's neighbour count, and whether it
    # is connected to the next point.
    n_neighbours, adjacency_deltas = np.zeros((2, len(nodes) + 1), dtype=np.int64)
    labels = np.arange(len(nodes))
    for a, b in _candidate_tree_pairs(bundle_pair):
        for left, right in cover_tree.find_similar_ranges(
            trees[a], trees[b], min_cosine
        ):
            left = left + offsets[a]
            right = right + offsets[b]
            directions = [(left, right)] if a == b else [(left, right), (right, left)]
            for (start, end), (low, high) in directions:
                np.add.at(n_neighbours, start, prefix_counts[high] - prefix_counts[low])
                np.add.at(n_neighbours, end, prefix_counts[low] - prefix_counts[high])
                np.add.at(adjacency_deltas, start, 1)
                np.add.at(adjacency_deltas, end - 1, -1)
            labels = union_components(labels, left[0], right[0])
    connected_to_next = np.flatnonzero(np.cumsum(adjacency_deltas))
    labels = union_components(labels, connected_to_next, connected_to_next + 1)

    n_neighbours = np.cumsum(n_neighbours)[:-1]
    links = pa.table({"node": nodes, "partners": n_neighbours, "linked": nodes[labels]})
    return links.filter(n_neighbours > 0)
