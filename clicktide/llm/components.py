"""Connected components by iterative contraction of size-bounded graph partitions.

Each task computes the components of its edges and labels every node with a local root. Nodes
shared between partitions connect those roots, forming a smaller graph that is solved recursively
(Lattanzi et al., "Filtering: a method for solving graph problems in MapReduce", 2011).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from clicktide.llm.arrays import mix64
from clicktide.operators.skew import lookup_join
from clicktide.storage import Stages

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, stages: Stages, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node id.

    ``edges`` is a materialized table with two bigint columns. No task holds much more than
    ``edges_per_task`` edges, regardless of component size or node degree.
    """
    roots = _find_roots(edges.toDF("a", "b"), stages, edges_per_task, level=0)
    component_ids = stages.store(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return stages.store(
        lookup_join(roots, component_ids, ["root"]).select("node", "component")
    )


def _find_roots(
    edges: DataFrame, stages: Stages, edges_per_task: int, level: int
) -> DataFrame:
    """Map each ``node`` to a ``root`` shared by all nodes in its component."""
    num_partitions = math.ceil(edges.count() / edges_per_task)
    # Range partitioning colocates a node's edges but can still split those of a high-degree node.
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.repartition(1)
    )
    contract = partial(_contract_partition, level=level)
    local_roots = stages.store(
        partitioned.mapInArrow(contract, "node bigint, root bigint, rank bigint")
    )
    if num_partitions <= 1:
        return local_roots.drop("rank")

    chosen_roots = stages.store(
        local_roots.groupBy("node").agg(min_by("root", "rank").alias("chosen"))
    )
    root_edges = (
        lookup_join(local_roots, chosen_roots, ["node"])
        .filter("root <> chosen")
        .select("root", "chosen")
    )
    root_edges = stages.store(root_edges.distinct().toDF("a", "b"))
    stages.release(local_roots)
    parent_roots = _find_roots(
        root_edges, stages, edges_per_task, level + 1
    ).withColumnRenamed("node", "chosen")
    root = coalesce("root", "chosen").alias("root")
    return stages.store(
        lookup_join(chosen_roots, parent_roots, ["chosen"]).select("node", root)
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Find a partition's local roots. Ranks are rehashed per level to avoid worst-case id order."""
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    ranks = mix64(mix64(endpoints) + np.uint64(level)).view(np.int64)
    ranks, first_idx, inverse = np.unique(ranks, return_index=True, return_inverse=True)
    nodes = endpoints[first_idx]
    roots = _union_find(inverse[::2], inverse[1::2], len(ranks))
    yield pa.record_batch([nodes, nodes[roots], ranks[roots]], ["node", "root", "rank"])


def _union_find(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Vectorized union-find: link each root to its smallest neighbor, compress paths, repeat."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots
