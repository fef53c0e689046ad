"""Tests for graph algorithms, using a dense-matrix reference solution for PageRank."""

import numpy as np
import pytest

from clicktide.operators.graph import (
    shortest_path_lengths,
    page_rank,
    reach_probability,
)
from clicktide.plans import journeys
from clicktide.session import CHUNK_ROWS_KEY
from clicktide.sources.literals import create_dataframe
from tests.helpers import connect_duckdb, collect_stage_metrics


def create_nodes_df(spark, nodes):
    return create_dataframe(spark, [(node,) for node in nodes], "node string")


def create_edges_df(spark, edges):
    return create_dataframe(spark, edges, "src string, dst string, weight double")


def solve_pagerank(nodes, edges, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = damping * (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damped_transitions, teleport))
    )


def test_url_rank_converges_to_fixed_point(spark, awkward):
    transitions = connect_duckdb(awkward).sql(journeys.URL_TRANSITIONS_SQL).fetchall()
    edges = [row[:3] for row in transitions if row[1] not in (None, row[0])]
    expected = solve_pagerank(list({row[0] for row in transitions}), edges)
    assert dict(journeys.url_rank(spark, awkward).collect()) == pytest.approx(
        expected, rel=1e-7
    )


def test_page_rank_handles_split_hub_cycle_dangling_and_isolated_nodes(
    spark, as_if_large
):
    leaves = [f"leaf{i}" for i in range(12)]
    edges = [("hub", leaf, 1.0 + i) for i, leaf in enumerate(leaves)]
    edges += [("", "hub", 1.0), ("leaf0", "leaf1", 2.0), ("leaf1", "leaf0", 5.0)]
    nodes = ["", "hub", "lone", *leaves]
    ranks_df = page_rank(
        create_nodes_df(spark, nodes), create_edges_df(spark, edges), damping=0.4
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        solve_pagerank(nodes, edges, 0.4), rel=1e-7
    )


def test_page_rank_on_small_graph_averages_at_most_one_task_per_core_per_stage(
    spark, configure
):
    num_cores = spark.sparkContext.defaultParallelism
    configure(CHUNK_ROWS_KEY, 5)
    configure("spark.sql.shuffle.partitions", 8 * num_cores)
    nodes = [str(i) for i in range(40 * num_cores)]
    edges = [("0", node, 1.0) for node in nodes[1:]]
    ranks = {}

    def run_page_rank():
        ranks.update(
            page_rank(
                create_nodes_df(spark, nodes), create_edges_df(spark, edges), 0.1
            ).collect()
        )

    task_counts = [
        stage.numCompleteTasks()
        for stage in collect_stage_metrics(spark, run_page_rank)
    ]
    assert sum(task_counts) <= num_cores * len(task_counts)
    assert ranks == pytest.approx(solve_pagerank(nodes, edges, 0.1), rel=1e-7)


def test_url_rank_is_empty_for_empty_input(spark, empty_tables):
    assert journeys.url_rank(spark, empty_tables).collect() == []


def test_shortest_paths_use_shortcuts_and_ignore_back_edges(spark):
    chain = [(f"n{i}", f"n{i + 1}", 1.0) for i in range(14)]
    edges_df = create_edges_df(
        spark, [*chain, ("n0", "n3", 1.0), ("n9", "n1", 1.0), ("far", "n0", 1.0)]
    )
    expected = {f"n{i}": i if i < 3 else i - 2 for i in range(15)}
    assert (
        dict(shortest_path_lengths(edges_df, create_nodes_df(spark, ["n0"])).collect())
        == expected
    )


def test_shortest_paths_traverse_hundreds_of_hops(spark):
    pairs = [(i, i + 1) for i in range(400)] + [(i + 1, i) for i in range(250, 400)]
    pairs += [(100, 140), (400, 30), (500, 501), (501, 500)]
    edges_df = create_edges_df(
        spark, [(str(source), str(target), 1.0) for source, target in pairs]
    )
    expected = {str(i): i if i < 140 else i - 39 for i in range(401)}
    assert (
        dict(shortest_path_lengths(edges_df, create_nodes_df(spark, ["0"])).collect())
        == expected
    )


def test_reach_probability_treats_targets_as_absorbing_states(spark):
    transitions_df = create_edges_df(
        spark, [("a", "a", 0.5), ("a", "pay", 0.25), ("pay", "b", 1.0)]
    )
    probabilities = dict(
        reach_probability(
            transitions_df, create_nodes_df(spark, ["pay"]), steps=12
        ).collect()
    )
    assert probabilities == pytest.approx({"pay": 1.0, "a": 0.5 * (1 - 0.5**12)})
