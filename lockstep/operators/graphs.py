"""Compute path lengths across many directed graphs of any size, including cyclic graphs.

Edges are (`node`, `next`) rows of integers, strings or structs of those types. An expression over `node`
identifies the graph that a row belongs to. For every node, both operators solve

    distance(node) = min or max over outgoing edges of (edge length + distance(next))

Graph sizes are counted first. Small graphs are searched within tasks, using one shuffle regardless of depth.

Large graphs are contracted by iterative joins. In each iteration, an edge picks up the best known distance of its
destination. If the destination has no outgoing edges left, the edge is resolved. If it has a single successor, the
edge is redirected there (pointer jumping), so a chain of n nodes takes about log2(n) iterations. Resolved nodes are
dropped from the working table, which is checkpointed to shared storage after every iteration. Once that table is
small enough, it is searched like a small graph.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lockstep.operators.joins import lookup
from lockstep.operators.latest import aggregate_by_key
from lockstep.operators.skew import split_by_group_size
from lockstep.operators.small_graphs import (
    INFINITE_DISTANCE,
    GraphSearch,
    longest_distances,
    search_per_graph,
    shortest_distances,
)
from lockstep.storage.scratch import (
    materialize_and_measure,
    new_scratch_path,
    write_table,
)

# Maximum size, in rows, of a graph that is searched within a single task.
MAX_SMALL_GRAPH = 100_000


@dataclass(frozen=True)
class _PathObjective:
    """Strategy for longest- or shortest-path search, including how to detect progress in an iteration."""

    search: GraphSearch
    aggregate: Callable[[Column | str], Column]
    better: Callable[[Column, Column], Column]
    progressed: Callable[[Column], Column]


_LONGEST = _PathObjective(
    longest_distances, F.max, F.greatest, lambda _: F.col("far.lowest").isNull()
)
_SHORTEST = _PathObjective(
    shortest_distances,
    F.min,
    F.least,
    lambda distance: ~distance.eqNullSafe(F.col("distance")),
)


def compute_longest_paths(edges: DataFrame, graph_key: Column) -> DataFrame:
    """Return the longest path length (`hops`) from each node in `edges`, or null if the node can reach a cycle."""
    links = edges.select(
        "node", "next", F.struct(F.lit(1).cast("long").alias("hops")).alias("distance")
    )
    hops = F.zeroifnull("distance.hops")
    return _compute_distances(links, graph_key, _LONGEST).select(
        "node", F.when(hops < INFINITE_DISTANCE, hops).cast("int").alias("hops")
    )


def find_nearest_targets(
    edges: DataFrame, targets: DataFrame, graph_key: Column
) -> DataFrame:
    """Return the nearest target (`goal`) and its distance (`hops`) for each node that can reach a target.

    Targets are the `node` values in `targets`. Ties are broken by choosing the smallest target.
    """
    zero_distance = F.struct(
        F.lit(0).cast("long").alias("hops"), F.col("node").alias("goal")
    )
    links = edges.select("node", "next").unionByName(
        targets.select("node", zero_distance.alias("distance")),
        allowMissingColumns=True,
    )
    nearest = _compute_distances(links, graph_key, _SHORTEST).filter(
        F.col("distance").isNotNull()
    )
    return nearest.select(
        "node", F.col("distance.hops").cast("int").alias("hops"), "distance.goal"
    )


def _compute_distances(
    links: DataFrame, graph_key: Column, objective: _PathObjective
) -> DataFrame:
    """Compute the best `distance` per `node`. Each link holds an edge with its `length`, a node distance, or both."""
    links = links.withColumn(
        "length", F.when(F.col("next").isNotNull(), F.lit(1).cast("long"))
    )
    links, n_links = materialize_and_measure(links, F.count("*"))
    if n_links <= MAX_SMALL_GRAPH:
        return search_per_graph(links, graph_key, objective.search)
    small_graphs, large_graphs = split_by_group_size(
        links.withColumn("graph", graph_key), ["graph"], MAX_SMALL_GRAPH
    )
    distances = search_per_graph(small_graphs, graph_key, objective.search)
    if large_graphs is None:
        return distances
    return distances.unionByName(
        _contract_graph(large_graphs.drop("graph").distinct(), graph_key, objective)
    )


def _contract_graph(
    links: DataFrame, graph_key: Column, objective: _PathObjective
) -> DataFrame:
    """Contract until the working table is small or progress stops, then return the best distances of all iterations."""
    spark = links.sparkSession
    scratch_dir = new_scratch_path(links.sparkSession)
    paths = []
    is_edge = F.col("next").isNotNull()
    contract = _make_contraction_step(objective)
    should_continue = (F.bool_or("progressed") & F.bool_or(is_edge)).alias("go_on")
    links = links.withColumn("progressed", F.lit(True))
    remainder = None
    while remainder is None:
        metrics = Observation()
        paths.append(f"{scratch_dir}/{len(paths)}")
        links = write_table(
            links.observe(metrics, should_continue, F.count("*").alias("n_links")).drop(
                "progressed"
            ),
            paths[-1],
        )
        if metrics.get["n_links"] <= MAX_SMALL_GRAPH:
            remainder = search_per_graph(links, graph_key, objective.search)
        elif metrics.get["go_on"]:
            links = contract(links)
        else:
            remainder = links.filter(is_edge).withColumn(
                "distance",
                F.col("distance").withField("hops", F.lit(INFINITE_DISTANCE)),
            )
    distances = (
        spark.read.schema(links.schema)
        .parquet(*paths)
        .unionByName(remainder, allowMissingColumns=True)
    )
    return aggregate_by_key(
        distances, ["node"], objective.aggregate("distance").alias("distance")
    )


def _make_contraction_step(
    objective: _PathObjective,
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that applies one contraction iteration to the working table."""

    def add_edge_length(hops: Column) -> Column:
        # Cap the length, since pointer jumping around a cycle would double it indefinitely.
        return F.least(F.col("length") + hops, F.lit(INFINITE_DISTANCE))

    summary = F.struct(
        objective.aggregate("distance").alias("distance"),
        objective.aggregate("length").alias("length"),
        F.min("next").alias("lowest"),
        F.max("next").alias("highest"),
    )
    dst = F.col("far")
    is_resolved = dst.lowest.isNull()
    has_one_successor = dst.lowest == dst.highest
    distance = objective.better(
        F.col("distance"),
        dst.distance.withField("hops", add_edge_length(dst.distance.hops)),
    )
    updated_edge = F.struct(
        F.col("node"),
        F.when(has_one_successor, dst.lowest)
        .when(~is_resolved, F.col("next"))
        .alias("next"),
        distance.alias("distance"),
        F.when(has_one_successor, add_edge_length(dst.length))
        .when(~is_resolved, F.col("length"))
        .alias("length"),
        objective.progressed(distance).alias("progressed"),
    )
    dst_distance = F.struct(
        F.col("next").alias("node"),
        F.lit(None).alias("next"),
        dst.distance.alias("distance"),
        F.lit(None).alias("length"),
        F.lit(False).alias("progressed"),
    )
    # Keep a resolved node while it has incoming edges, because other edges may be redirected to it in this iteration.
    output_rows = F.when(is_resolved, F.array(updated_edge, dst_distance)).otherwise(
        F.array(updated_edge)
    )

    def contract(links: DataFrame) -> DataFrame:
        destinations = aggregate_by_key(
            links, ["node"], summary.alias("far")
        ).withColumnRenamed("node", "next")
        edges = lookup(
            links.filter(F.col("next").isNotNull()), destinations, ["next"], "left"
        )
        unresolved = destinations.filter(~is_resolved).select(
            F.inline(F.array(dst_distance))
        )
        return edges.select(F.inline(output_rows)).unionByName(unresolved)

    return contract
