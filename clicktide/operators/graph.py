"""Iterative graph algorithms implemented with joins and aggregations.

Nodes are a DataFrame with a ``node`` column; edges are a DataFrame of distinct ``src`` and ``dst``
pairs with a ``weight``. Materialize both first, since they are read more than once. Intermediate
results are checkpointed to shared storage, so losing an executor costs a few iterations at most.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    xxhash64,
)

from clicktide import storage
from clicktide.operators.skew import Salting, salted_join
from clicktide.session import (
    CHUNK_ROWS_KEY,
    get_setting,
    get_shuffle_partitions,
    clone_session,
    estimate_num_tasks,
)
from clicktide.sinks.folders import BATCH_ID_COL, BatchFolder

_STEPS_PER_CHECKPOINT = 10
_NEAR_LEVELS = 16

# Keep plans short: each task reports the metrics of all earlier steps in its plan to the driver.
_STEPS_PER_PLAN = 5

# Edges are streamed rather than buffered, so a task can process a multiple of its row budget.
_EDGES_PER_TASK_ROW = 4

_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


class _Propagation:
    """Message passing over pre-partitioned edges, with hubs salted; only node values are shuffled.

    Every step has the same plan, so it runs in a session with adaptive query execution disabled
    to avoid replanning all remaining steps after each one. Every step also incurs per-partition
    overhead, so the partition count exceeds the core count only when the edge count requires it.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        chunk_rows = get_setting(spark, CHUNK_ROWS_KEY)
        self.session = clone_session(spark, _STATIC_PLAN_CONF)
        self.stages = storage.Stages("graph")
        self._midway: list[DataFrame] = []
        edges = self.checkpoint(edges)
        num_edges = edges.count()
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(get_shuffle_partitions(spark), num_cores, 2 + num_edges // chunk_rows),
            estimate_num_tasks(spark, num_edges // _EDGES_PER_TASK_ROW),
        )
        self.session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        # Salting adds a second shuffle per step, which only pays off above half a partition per hub.
        self.session.conf.set(
            CHUNK_ROWS_KEY, max(chunk_rows, num_edges // (2 * num_partitions))
        )
        self.salting = Salting.measure(["src"], edges, None)
        self.edges = self.salting.placed_left(edges, num_partitions)

    def __enter__(self) -> "_Propagation":
        self.edges.persist()
        return self

    def __exit__(self, *_) -> None:
        self.edges.unpersist()
        self.stages.close()

    def checkpoint(self, df: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Checkpoint ``df`` until the context exits, and release the superseded checkpoints."""
        checkpointed_df = self.stages.store(df, self.session)
        self.stages.release(*superseded)
        return checkpointed_df

    def edges_from(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of the given nodes, joined with the nodes' other columns."""
        src_nodes = self.salting.right(nodes.withColumnRenamed("node", "src"))
        return self.edges.join(
            src_nodes.hint("shuffle_hash"), self.salting.join_columns
        )

    def step(
        self, values: DataFrame, scale: float = 1.0, offset: float = 0.0
    ) -> DataFrame:
        """Compute each node's new ``value``: the weighted sum of its inputs, scaled and offset."""
        new_value = expr("sum(weight * value)") * scale + offset
        grouped_by_dst = self.edges_from(values).groupBy(col("dst").alias("node"))
        return grouped_by_dst.agg(new_value.alias("value"))

    def walk(
        self, values: DataFrame, steps: int, scale: float = 1.0, offset: float = 0.0
    ) -> DataFrame:
        """Propagate values for ``steps`` iterations. Checkpoint the result before the next walk."""
        for iteration in range(steps):
            if iteration and iteration % _STEPS_PER_PLAN == 0:
                values = self.checkpoint(values, *self._midway)
                self._midway = [values]
            values = self.step(values, scale, offset)
        return values


def _self_loop_columns(node: Column, weight: float) -> list[Column]:
    return [node.alias("src"), node.alias("dst"), lit(weight).alias("weight")]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each node's PageRank ``score`` to a relative error of about ``tolerance``.

    A dangling node distributes its score evenly over all nodes. That contribution and
    teleportation add the same offset to every node, so they only scale the fixed point. The
    offset is recomputed at each checkpoint, and the steps in between need no global sum.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    nodes = storage.materialize(
        nodes.join(out_weights.withColumnRenamed("src", "node"), "node", "left")
    )
    num_nodes, num_non_dangling, num_hashes = nodes.agg(
        count("*"), count("out_weight"), count_distinct(xxhash64("node"))
    ).collect()[0]
    if num_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    # Hashes are much cheaper to shuffle than names, so use them as IDs unless any collide.
    node_id = xxhash64 if num_hashes == num_nodes else col
    normalized_edges = salted_join(edges, out_weights, ["src"], "left").select(
        node_id("src"), node_id("dst"), col("weight") / col("out_weight")
    )
    initial_ranks = nodes.select(node_id("node"), isnotnull("out_weight"), lit(1.0))
    # Zero-weight self-loops keep nodes without incoming edges in every step's result.
    with _Propagation(
        nodes.select(*_self_loop_columns(node_id("node"), 0.0)).union(normalized_edges)
    ) as graph:
        ranks = initial_ranks.toDF("node", "sends", "value")
        mass, non_dangling_mass = float(num_nodes), float(num_non_dangling)
        contraction = damping**_STEPS_PER_CHECKPOINT
        # The error is within tolerance after this many rounds; one more confirms convergence.
        max_rounds = math.ceil(
            math.log(tolerance * (1 - damping) / (2 * num_nodes), contraction)
        )
        for _ in range(max_rounds + 1):
            offset = (mass - damping * non_dangling_mass) / num_nodes
            values = graph.walk(ranks, _STEPS_PER_CHECKPOINT, damping, offset)
            previous_ranks = ranks.selectExpr("node", "sends", "value AS old")
            ranks = graph.checkpoint(values.join(previous_ranks, "node"), ranks)
            mass, non_dangling_mass, relative_change = ranks.selectExpr(
                "sum(value)",
                "sum(IF(sends, value, 0))",
                "max(value / old) / min(value / old) - 1",
            ).collect()[0]
            if relative_change * contraction / (1 - contraction) <= tolerance:
                break
        else:
            raise ArithmeticError(
                f"PageRank did not converge to a tolerance of {tolerance}"
            )
        scores = ranks.select(
            col("node").alias("short"), (col("value") / mass).alias("score")
        )
        scores = storage.materialize(scores, "graph", nodes.sparkSession)
    return nodes.join(scores, node_id("node") == col("short")).select("node", "score")


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from any source to each reachable node.

    Runs a breadth-first search up to a typical site depth, writing each level once. Remaining
    nodes lie on long chains, such as a crawler's path, and are reached by path doubling.
    """
    spark = edges.sparkSession
    folder = storage.create_temp_folder(spark, "levels")
    with _Propagation(edges.select("src", "dst")) as graph:
        levels = BatchFolder(graph.session, folder, sources.schema)
        depth, frontier = 0, levels.store(sources, 0)
        while depth < _NEAR_LEVELS and frontier.count():
            depth += 1
            neighbors = graph.edges_from(frontier).select("dst").distinct().toDF("node")
            frontier = levels.store(
                neighbors.join(levels.read(), "node", "left_anti"), depth
            )

    visited = BatchFolder(spark, folder, sources.schema).read_batches(range(depth + 1))
    bfs_hops = visited.select("node", col(BATCH_ID_COL).cast("int").alias("hops"))
    if depth < _NEAR_LEVELS:
        return bfs_hops
    remaining_edges = salted_join(
        edges, bfs_hops.select(col("node").alias("dst")), ["dst"], "left_anti"
    )
    is_deepest = col("hops") == depth
    deep_hops = _relax_distances(
        storage.materialize(remaining_edges.select("src", "dst")),
        bfs_hops.filter(is_deepest),
    )
    return bfs_hops.filter(~is_deepest).union(
        deep_hops.withColumn("hops", col("hops").cast("int"))
    )


def _relax_distances(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Relax distances until convergence, adding shortcut edges of twice the length each round.

    Every shortcut represents a real path and all original edges are kept, so the result is exact.
    """
    max_hops, length = edges.count(), 1
    shortcuts = edges
    all_edges = edges.withColumn("length", lit(1).cast("bigint"))
    distances = frontier
    while not frontier.isEmpty():
        if 2 * length <= max_hops:
            shortcuts = storage.materialize(_build_shortcut_edges(shortcuts))
            length = 2 * length
            all_edges = all_edges.union(shortcuts.withColumn("length", lit(length)))
        candidates = salted_join(all_edges, frontier.toDF("src", "hops"), ["src"])
        merged_df = storage.materialize(
            distances.selectExpr("node", "hops", "hops AS old")
            .union(candidates.selectExpr("dst", "hops + length", "NULL"))
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("old").alias("old"))
        )
        distances = merged_df.drop("old")
        frontier = merged_df.filter("NOT hops <=> old").drop("old")
    return distances


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return an edge for each two-hop path through a node with in- and out-degree at most two."""
    endpoints = edges.select(explode(array("src", "dst")).alias("via"), "src")
    is_outgoing = col("via") == col("src")
    chain_nodes = (
        endpoints.groupBy("via")
        .agg(greatest(count_if(is_outgoing), count_if(~is_outgoing)).alias("ways"))
        .filter("ways <= 2")
    )
    incoming_edges = edges.toDF("src", "via").join(chain_nodes, "via", "left_semi")
    two_hop_paths = incoming_edges.join(edges.toDF("via", "dst"), "via")
    return two_hop_paths.filter("src <> dst").select("src", "dst").distinct()


def reach_probability(
    transitions: DataFrame, targets: DataFrame, steps: int
) -> DataFrame:
    """Compute the probability that a random walk from each node hits a target within ``steps``.

    A transition's weight is its probability; if a node's weights sum to less than 1, the remainder
    is the probability that the walk ends there. The result is in the ``chance`` column, and nodes
    that cannot reach a target are omitted.
    """
    non_target_edges = salted_join(
        transitions, targets.withColumnRenamed("node", "src"), ["src"], "left_anti"
    )
    reversed_edges = targets.select(*_self_loop_columns(col("node"), 1.0)).union(
        non_target_edges.select("dst", "src", "weight")
    )
    values = targets.withColumn("value", lit(1.0))
    with _Propagation(reversed_edges) as graph:
        probabilities = graph.walk(values, steps).toDF("node", "chance")
        return storage.materialize(probabilities, "graph", transitions.sparkSession)
