"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.skew import salted_lookup
from lockstep.storage.scratch import materialize, materialize_and_measure

LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. `edges` has two ID columns.

    Each task first contracts a bounded partition of the edges. Components that span partitions are then merged by
    alternating large-star and small-star steps (Kiveris et al., 2014), so no task has to hold an entire component.
    """
    edges, n_edges = materialize_and_measure(edges.toDF("node", "root"), F.count("*"))
    if not n_edges:
        return edges
    n_partitions = ceil(n_edges / LINKS_PER_TASK)
    stars = materialize(
        edges.repartition(n_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )
    converged = n_partitions == 1
    while not converged:
        stars, n_large_star_updates = _large_star(stars)
        stars, n_small_star_updates = _small_star(stars)
        converged = not n_large_star_updates and not n_small_star_updates
    return stars


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _large_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Redirect each edge to the smallest neighbour of its smaller endpoint."""
    min_roots = _min_roots(edges).withColumnRenamed("node", "root")
    edges = salted_lookup(edges, min_roots, ["root"], "left")
    return _materialize_edges(
        edges.select("node", F.coalesce("lowest", "root"), F.col("lowest").isNotNull())
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """For each node with several smaller neighbours, connect those neighbours to the smallest one."""
    is_updated = F.col("root") != F.col("lowest")
    edges = salted_lookup(edges, _min_roots(edges), ["node"])
    return _materialize_edges(
        edges.select(
            F.when(is_updated, F.col("root")).otherwise(F.col("node")),
            "lowest",
            is_updated,
        )
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.toDF("node", "root", "moved")
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
    materialized, n_updated = materialize_and_measure(
        distinct_edges, F.count_if("moved")
    )
    return materialized.drop("moved"), n_updated
