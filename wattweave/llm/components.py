"""Connected components of a graph represented as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweave.llm.batches import Batches, coalesce_batches
from wattweave.operators.joins import join_lookup
from wattweave.sources.scratch import stage

_EDGES_PER_BATCH = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges as two long columns.

    Roots themselves have no row. Each iteration hooks nodes to their smallest neighbour and halves the paths to
    the roots (Liu and Tarjan 2019), so the iteration count is logarithmic in component size. Every iteration
    is staged in the shared scratch folder to truncate the lineage.
    """
    edges = _normalize_edges(input_edges, *map(F.col, input_edges.columns))
    while True:
        edges = stage(edges.mapInArrow(_contract, "high long, low long"), "links")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _shortcut_edges(edges)


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints).distinct()


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Link each non-root node (`high`) of an in-memory graph to the smallest node in its component (`low`)."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes != nodes[root]
    return pa.table({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def _contract(batches: Batches) -> Batches:
    """Contract local components into stars, acting as a map-side combiner before the shuffle."""
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        yield from compute_star_edges(
            edges["high"].to_numpy(), edges["low"].to_numpy()
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return nodes.filter("end = 0 AND degree > 1").isEmpty()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and every other edge to the parents of its endpoints."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    edges = join_lookup(
        join_lookup(edges, parents, ["high"]),
        parents.toDF("low", "low_parent"),
        ["low"],
    )
    src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("parent")
    )
    return _normalize_edges(edges, src, F.coalesce("low_parent", "low"))
