"""Navigation graph analytics, with URLs as nodes and in-session transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from clicktide import storage
from clicktide.analytics.journeys import (
    SESSION_GAP_MS,
    count_transitions,
    with_transition_shares,
)
from clicktide.functions import urls
from clicktide.operators.graph import (
    shortest_path_lengths,
    page_rank,
    reach_probability,
)


def _get_nodes_and_transitions(
    clicks: DataFrame, gap_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Return nodes and transition counts. Exits are included, so ``from_url`` covers every URL."""
    transitions = storage.materialize(count_transitions(clicks, gap_ms), "moves")
    return transitions.select(col("from_url").alias("node")).distinct(), transitions


def _build_edges(transitions: DataFrame, weight_col: str) -> DataFrame:
    non_exits = transitions.filter(isnotnull("to_url"))
    return non_exits.select("from_url", "to_url", weight_col).toDF(
        "src", "dst", "weight"
    )


def compute_url_pagerank(
    clicks: DataFrame, damping: float = 0.85, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute PageRank per URL, weighting edges by transition count and ignoring self-loops."""
    nodes, transitions = _get_nodes_and_transitions(clicks, gap_ms)
    edges = _build_edges(transitions, "moves").filter("src <> dst")
    return page_rank(nodes, edges, damping).toDF("url", "score")


def url_depths(
    clicks: DataFrame, start_url: str = urls.START, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute the shortest path length from ``start_url`` to each URL, or null if unreachable."""
    nodes, transitions = _get_nodes_and_transitions(clicks, gap_ms)
    edges = _build_edges(transitions, "moves").filter("src <> dst")
    depths = shortest_path_lengths(edges, nodes.filter(col("node") == start_url))
    return nodes.join(depths, "node", "left").toDF("url", "depth")


def reach_probabilities(
    clicks: DataFrame,
    target_url: str = urls.PAY,
    max_steps: int = 10,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Compute the probability of reaching ``target_url`` from each URL within ``max_steps``."""
    nodes, transitions = _get_nodes_and_transitions(clicks, gap_ms)
    edges = _build_edges(with_transition_shares(transitions), "move_share")
    probabilities = reach_probability(
        edges, nodes.filter(col("node") == target_url), max_steps
    )
    return (
        nodes.join(probabilities, "node", "left")
        .fillna(0.0)
        .toDF("url", "reach_probability")
    )
