"""Test that graph traversal shuffles the edges only once, regardless of depth."""

from clicktide.operators.graph import shortest_path_lengths
from clicktide.session import CHUNK_ROWS_KEY
from clicktide.sources.literals import create_dataframe
from tests.helpers import count_shuffled_rows, write_table


def test_shortest_paths_shuffle_edges_once_with_split_hub(spark, tmp_path, configure):
    configure(CHUNK_ROWS_KEY, 100)
    edges = [(f"n{i}", f"n{i + 1}") for i in range(6)]
    edges += [("hub", f"leaf{i}") for i in range(5_000)]
    edges_df = spark.read.parquet(
        write_table(tmp_path / "edges", edges, "src string, dst string")
    )
    sources_df = create_dataframe(spark, [("n0",)], "node string")
    distances = {}

    shuffled_row_count = count_shuffled_rows(
        spark,
        lambda: distances.update(shortest_path_lengths(edges_df, sources_df).collect()),
    )
    assert distances == {f"n{i}": i for i in range(7)}
    assert shuffled_row_count < 1.1 * len(edges)
