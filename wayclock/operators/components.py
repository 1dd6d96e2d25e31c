"""Connected components of a graph of any size and shape.

Each iteration links every node to the smallest neighbour of its smaller neighbours, and then contracts the
subgraph in each partition locally. These are the large-star and small-star steps of Kiveris et al. (2014),
the second in a stronger form, so the number of iterations is logarithmic in the size of the graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col

from wayclock.sources.storage import materialize

_LINK_SCHEMA = "node bigint, component bigint"

# Approximate number of links contracted per batch. Bounds the memory used by each task.
_LINKS_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, the smallest node ID in that component.

    Edges have a ``source`` and a ``target`` and are treated as undirected. The algorithm converges in fewer
    iterations if connected edges are co-located in the same partition.
    """
    non_loop_edges = edges.filter(col("source") != col("target")).select(
        "source", "target"
    )
    links = non_loop_edges.mapInArrow(_contract_partition, _LINK_SCHEMA)
    while True:
        links = materialize(links)
        nodes = materialize(_summarize_neighbours(links))
        non_roots = nodes.filter(col("smallest").isNotNull())
        if non_roots.filter(
            col("has_larger") | (col("smallest") != col("largest"))
        ).isEmpty():
            return nodes.select("node", coalesce("smallest", "node").alias("component"))
        links = (
            links.join(
                non_roots.select(col("node").alias("component"), "smallest"),
                "component",
                "left",
            )
            .select("node", coalesce("smallest", "component").alias("component"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_partition, _LINK_SCHEMA)
        )


def _summarize_neighbours(links: DataFrame) -> DataFrame:
    """Return the min and max of each node's smaller neighbours, and whether it has a larger neighbour."""
    return (
        links.unionByName(
            links.select(col("component").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.min("component").alias("smallest"),
            F.max("component").alias("largest"),
            bool_or(col("component").isNull()).alias("has_larger"),
        )
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        n_buffered += batch.num_rows
        if n_buffered >= _LINKS_PER_BATCH:
            yield _to_star_links(np.hstack(buffer))
            # Carry over the last link so that a node whose links span two batches still connects them.
            buffer, n_buffered = [buffer[-1][:, -1:]], 0
    if n_buffered:
        yield _to_star_links(np.hstack(buffer))


def _to_star_links(links: np.ndarray) -> pa.RecordBatch:
    """Rewrite each component as a star, with one link from every other node to its smallest node."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[roots][is_leaf]})
