"""PageRank and shortest paths on ``source``/``target`` edge tables. Each uses one plan regardless of graph size."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayclock.session import get_target_parallelism
from wayclock.sources.storage import materialize

# Maximum size of a graph packed into one row for a task. Allows over ten million edges.
MAX_PACKED_BYTES = 256 << 20

_EDGE_BYTES = 24
_MIN_ORIGINS_PER_TASK = 64
_ROUNDS_PER_CHECKPOINT = 12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` in a graph with a ``weight`` on each edge. Scores sum to 1.

    Restarts and the scores of dangling nodes are distributed uniformly. This is equivalent to adding a unit of mass
    to every node in each iteration and normalizing at the end. The total mass never decreases, and its latest
    increase bounds the remaining growth, so iteration stops once that bound is within ``tolerance`` of the total.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    share = damping * col("weight") / col("out_weight")
    transitions = edges.join(out_weights, "source").select("source", "target", share)
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    shares = materialize(
        transitions.union(nodes.select("node", "node", lit(0.0))).toDF(
            "node", "target", "share"
        )
    )

    masses = nodes.withColumn("mass", lit(1.0))
    total = 0.0
    decay = damping**_ROUNDS_PER_CHECKPOINT
    while True:
        # Iterations within one plan reuse the same shuffle of the shares, and each shuffles only partial sums.
        for _ in range(_ROUNDS_PER_CHECKPOINT):
            contributions = shares.join(masses.hint("shuffle_hash"), "node").groupBy(
                col("target").alias("node")
            )
            masses = contributions.agg(
                (1 + F.sum(col("mass") * col("share"))).alias("mass")
            )
        masses = materialize(masses)
        previous_total = total
        total = masses.agg(F.sum("mass")).collect()[0][0] or 0.0
        if (total - previous_total) * decay / (1 - decay) <= tolerance * total:
            return masses.select("node", try_divide("mass", lit(total)).alias("score"))


def shortest_paths(edges: DataFrame, scope: str) -> DataFrame:
    """Compute all-pairs shortest paths, treating each value of ``scope`` as a separate graph.

    Edges have a positive integer ``cost``. A result row has ``origin``, ``destination``, the total ``cost``
    and ``n_edges``, the fewest edges among the paths of that cost.

    Origins are distributed across tasks, up to the session's target parallelism, and each task receives its graph as
    one packed row. A graph too large to pack raises ``ValueError``, as it would have too many node pairs to store.
    """
    edges = materialize(edges.select(scope, "source", "target", "cost"))
    max_edges = edges.groupBy(scope).count().agg(F.max("count")).collect()[0][0] or 0
    if max_edges * _EDGE_BYTES > MAX_PACKED_BYTES:
        raise ValueError(
            f"a graph of {max_edges} edges is too large to list the paths between all its nodes"
        )
    path_schema = StructType.fromDDL(
        "origin bigint, destination bigint, cost bigint, n_edges int"
    )
    schema = StructType([edges.schema[scope], *path_schema])

    def find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for graph in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            adjacency = defaultdict(list)
            for source, *out_edge in zip(
                graph["source"], graph["target"], graph["cost"]
            ):
                adjacency[source].append(out_edge)
            for origin in sorted(adjacency)[graph["task"] :: graph["n_tasks"]]:
                if paths := [
                    (graph[scope], origin, *path)
                    for path in _run_dijkstra(origin, adjacency)
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*paths))), to_arrow_schema(schema)
                    )

    max_tasks = get_target_parallelism(edges.sparkSession)
    n_tasks = least(
        ceil(size(array_distinct("edges.source")) / _MIN_ORIGINS_PER_TASK),
        lit(max_tasks),
    )
    return (
        edges.groupBy(scope)
        .agg(collect_list(struct("source", "target", "cost")).alias("edges"))
        .select(
            scope,
            "edges.source",
            "edges.target",
            "edges.cost",
            n_tasks.alias("n_tasks"),
        )
        .withColumn("task", explode(sequence(lit(0), col("n_tasks") - 1)))
        .repartition(max_tasks, scope, "task")
        .mapInArrow(find_paths, schema)
    )


def _run_dijkstra(
    origin: int, adjacency: dict[int, list]
) -> Iterator[tuple[int, int, int]]:
    """Yield every other node reachable from ``origin``, with the cost and edge count of its shortest path."""
    queue, visited = [(0, 0, origin)], set()
    while queue:
        path_cost, n_edges, node = heapq.heappop(queue)
        if node not in visited:
            visited.add(node)
            if n_edges:
                yield node, path_cost, n_edges
            for target, cost in adjacency.get(node, ()):
                heapq.heappush(queue, (path_cost + cost, n_edges + 1, target))
