"""Path distances in small graphs. Spark partitions the data by graph, and each is searched in a single task."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

# Sentinel distance for paths that reach a cycle. It exceeds any real path length.
INFINITE_DISTANCE = 2**60

_RESULTS_PER_BATCH = 10_000

# Takes (graph, node, next, length, distance) rows and maps nodes to distance tuples that start with the hop count.
GraphSearch = Callable[[Iterable[tuple]], dict[Hashable, tuple]]


def search_per_graph(
    links: DataFrame, graph_id: Column, search: GraphSearch
) -> DataFrame:
    """Run `search` on each graph and return `node` and `distance` pairs. A task holds one graph in memory at a time."""
    schema = links.select("node", "distance").schema.toNullable()
    return (
        links.select(graph_id.alias("graph"), "node", "next", "length", "distance")
        .repartition("graph")
        .sortWithinPartitions("graph")
        .mapInArrow(
            partial(_search_sorted_batches, search, to_arrow_schema(schema)), schema
        )
    )


def longest_distances(links: Iterable[tuple]) -> dict[Hashable, tuple]:
    """Compute longest distances in reverse topological order. Nodes that reach a cycle get `INFINITE_DISTANCE`."""
    hops = defaultdict(int)
    incoming = defaultdict(list)
    out_degree = Counter()
    for _, node, dst, length, distance in links:
        hops[node] = max(hops[node], distance[0] if distance else 0)
        if dst is not None:
            incoming[dst].append((node, length))
            out_degree[node] += 1
    ready = [dst for dst in incoming if not out_degree[dst]]
    while ready:
        dst = ready.pop()
        for node, length in incoming[dst]:
            hops[node] = max(hops[node], length + hops[dst])
            out_degree[node] -= 1
            if not out_degree[node]:
                ready.append(node)
    return {
        node: (INFINITE_DISTANCE if out_degree[node] else max_hops,)
        for node, max_hops in hops.items()
    }


def shortest_distances(links: Iterable[tuple]) -> dict[Hashable, tuple]:
    """Run multi-source Dijkstra over reversed edges, starting from all nodes with an initial distance."""
    distances = {}
    incoming = defaultdict(list)
    frontier = []
    for _, node, dst, length, distance in links:
        if distance:
            heapq.heappush(frontier, (distance, node))
        if dst is not None:
            incoming[dst].append((node, length))
    while frontier:
        (hops, goal), dst = heapq.heappop(frontier)
        if dst not in distances:
            distances[dst] = (hops, goal)
            for node, length in incoming[dst]:
                heapq.heappush(frontier, ((hops + length, goal), node))
    return distances


def _search_sorted_batches(
    search: GraphSearch, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = (
        link
        for batch in batches
        for link in zip(*map(_to_hashable_values, batch.columns))
    )
    results = (
        result
        for _, graph in groupby(links, key=itemgetter(0))
        for result in search(graph).items()
    )
    while rows := list(islice(results, _RESULTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _to_hashable_values(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list, with structs as tuples."""
    if not pa.types.is_struct(column.type):
        return column.to_pylist()
    structs = zip(*map(_to_hashable_values, column.flatten()))
    return [
        struct if valid else None
        for struct, valid in zip(structs, column.is_valid().to_pylist())
    ]
