"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import explode_structs, record
from goalmart.llm.tables import LookupTable
from goalmart.scratch import Workspace

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a star forest that links each non-root node to the minimum node of its component."""
    nodes, codes = np.unique(np.concatenate((left, right)), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = codes.reshape(2, len(left))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parents != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parents[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield build_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(
        explode_structs(
            record(end=F.col(name), is_leaf=F.lit(name == "node"))
            for name in edges.columns
        )
    )
    is_inner = (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("is_inner")
    return endpoints.groupBy("end").agg(is_inner).where("is_inner").isEmpty()


def _with_min_root(edges: DataFrame, key_col: str, scratch: Workspace) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias("key")).agg(
        F.min("root").alias("least")
    )
    return LookupTable(min_roots, ["key"], "least-roots", scratch).join(
        edges.withColumn("key", F.col(key_col)), "left"
    )


def connected_components(
    pairs: DataFrame, scratch: Workspace, links_per_task: int = EDGES_PER_TASK
) -> LookupTable:
    """Return a lookup from each non-root `node` to its `root`, the minimum node of its component.

    In each iteration, every task first contracts its partition of about `links_per_task` edges. Components that
    still span partitions are merged by one large-star and one small-star step (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). The edge count never grows, and even a long chain converges in a few iterations.
    """
    edges = scratch.store(pairs.toDF("node", "root"), "links")
    num_partitions = edges.count() // links_per_task + 1
    while True:
        contracted = LookupTable(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            ),
            ["node"],
            "contracted-links",
            scratch,
        )
        if num_partitions == 1 or _is_star_forest(contracted.rows):
            return contracted
        grandparent = F.coalesce("least", "root").alias("root")
        large_star = (
            _with_min_root(contracted.rows, "root", scratch)
            .select("node", grandparent)
            .distinct()
        )
        relinked_node = F.when(
            F.col("root") == F.col("least"), F.col("node")
        ).otherwise(F.col("root"))
        edges = (
            _with_min_root(scratch.store(large_star, "links"), "node", scratch)
            .select(relinked_node, "least")
            .toDF("node", "root")
        )
