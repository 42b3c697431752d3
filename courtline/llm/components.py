"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from courtline.runtime.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGE_BATCH_SIZE = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Every row in ``edges`` must satisfy ``parent < node``. Each iteration is materialized to shared
    storage. Only min aggregations and joins are needed, so no task has to hold a node's full
    adjacency list in memory.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges)).distinct()
        edges = materialize(edges.mapInArrow(_contract_batches, EDGE_SCHEMA))
    return edges.withColumnRenamed("parent", "root")


def contract_edges(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract arrays of node pairs to about one edge per node, preserving connectivity."""
    buffer, n_edges = [], 0
    for pair in pairs:
        buffer.append(np.stack(pair).view(np.int64))
        n_edges += len(pair[0])
        if n_edges >= EDGE_BATCH_SIZE:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(materialize(grandparents), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    child_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = edges.join(materialize(_min_parents(edges)), "node")
    return joined.select(child_node.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("is_child").alias("child"), count("*").alias("n")
    )
    return degrees.filter((col("child") == 1) & (col("n") > 1)).count() == 0
