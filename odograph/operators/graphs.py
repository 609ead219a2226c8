"""Spatially partitioned graph algorithms.

Edges have bigint columns ``src`` and ``dst``, and a spatial sort key ``place`` that keeps nearby
edges together. Edges are range-partitioned by this key and each task solves its subgraph locally,
so a path of any length within one partition takes a single iteration.
"""

from __future__ import annotations

import math
import random
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.functions import kernels
from odograph.operators.joins import lookup_join
from odograph.sources.scratch import Checkpoint, save

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> Checkpoint:
    """Label each ``node`` in ``edges`` with its ``component``, identified by its minimum node ID.

    Each iteration merges the nodes connected within a partition and relabels the edges. Only edges
    that link different partitions' subgraphs remain, and they are the input to the next iteration.
    """
    remaining_edges = save(edges.select("src", "dst", "place"))
    if remaining_edges.count <= EDGES_PER_TASK:
        components = _merge_locally(remaining_edges)
        remaining_edges.free()
        return components

    # Always merging into the minimum ID could shrink a path of ascending IDs by only one node per
    # iteration, so reorder the nodes each time (Bögeholz et al., randomised contraction).
    mappings, rng = [], random.Random(0)
    while remaining_edges.count:
        mappings.append(_merge_locally(remaining_edges, rng.getrandbits(63)))
        remaining_edges = _replace_checkpoint(
            _contract_edges(remaining_edges.rows, mappings[-1]), remaining_edges
        )
    remaining_edges.free()

    components = mappings.pop()
    for mapping in reversed(mappings):
        relabelled_df = relabel_nodes(mapping.rows, components, "component")
        components = _replace_checkpoint(relabelled_df, mapping, components)
    min_node_ids = save(components.rows.groupBy("component").agg(F.min("node")))
    return _replace_checkpoint(
        relabel_nodes(components.rows, min_node_ids, "component"),
        components,
        min_node_ids,
    )


def relabel_nodes(rows: DataFrame, components: Checkpoint, *columns: str) -> DataFrame:
    """Replace node IDs in ``columns`` with their component IDs, leaving unmatched IDs unchanged."""
    for column in columns:
        joined_df = lookup_join(
            rows, components.renamed(column, "new_label"), [column], "left"
        )
        rows = joined_df.withColumn(column, F.coalesce("new_label", column)).drop(
            "new_label"
        )
    return rows


def find_dominated_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes excluded from the greedy maximal independent set.

    Nodes are selected in ascending ID order unless a neighbour is already selected. The result is
    independent of partitioning (Blelloch, Fineman and Shun, 2012). Until the edges fit in one task,
    each iteration selects every node with a lower ID than all its neighbours. This takes few
    iterations if IDs are randomly assigned. The ``place`` column is not required.
    """
    endpoint_cols = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    remaining_edges = save(edges.select(*endpoint_cols))
    dominated_batches = []
    while remaining_edges.count > EDGES_PER_TASK:
        higher_endpoints_df = remaining_edges.rows.select("dst").distinct().toDF("src")
        selected_src_edges_df = lookup_join(
            remaining_edges.rows, higher_endpoints_df, ["src"], "anti"
        )
        dominated_batches.append(save(selected_src_edges_df.select("dst").distinct()))
        unresolved_df = remaining_edges.rows
        for column in ("src", "dst"):
            unresolved_df = lookup_join(
                unresolved_df, dominated_batches[-1].renamed(column), [column], "anti"
            )
        remaining_edges = _replace_checkpoint(unresolved_df, remaining_edges)
    final_batch_df = remaining_edges.rows.coalesce(1).mapInArrow(
        kernels.dominated_nodes, "node long"
    )
    return reduce(
        DataFrame.union, (batch.rows for batch in dominated_batches), final_batch_df
    )


def _replace_checkpoint(rows: DataFrame, *old_checkpoints: Checkpoint) -> Checkpoint:
    new_checkpoint = save(rows)
    for checkpoint in old_checkpoints:
        checkpoint.free()
    return new_checkpoint


def _partition_edges(edges: Checkpoint) -> DataFrame:
    num_partitions = max(1, math.ceil(edges.count / EDGES_PER_TASK))
    return edges.rows.repartitionByRange(num_partitions, "place", "src", "dst").select(
        "src", "dst"
    )


def _merge_locally(edges: Checkpoint, mask: int = 0) -> Checkpoint:
    """Map each node to the minimum node, by ``node XOR mask``, connected to it in any partition."""

    def apply_xor_mask(rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(column).bitwiseXOR(mask).alias(column) for column in rows.columns)
        )

    partitioned_df = apply_xor_mask(_partition_edges(edges))
    local_components_df = partitioned_df.mapInArrow(
        kernels.lowest_linked_nodes, "node long, component long"
    )
    return save(
        apply_xor_mask(
            local_components_df.groupBy("node").agg(
                F.min("component").alias("component")
            )
        )
    )


def _contract_edges(edges: DataFrame, mapping: Checkpoint) -> DataFrame:
    cross_edges_df = relabel_nodes(edges, mapping, "src", "dst").filter(
        F.col("src") != F.col("dst")
    )
    endpoint_cols = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return cross_edges_df.groupBy(*endpoint_cols).agg(F.min("place").alias("place"))
