import random

import pytest

from clicktide.llm import queries
from clicktide.llm.hamming_search import nearest_codes, sign_code
from clicktide.sources.literals import create_dataframe
from tests.helpers import assert_matches_sql, in_order, count_shuffled_rows
from tests.llm import samples

CODES_SCHEMA = "id bigint, code binary"


def brute_force_knn(query_rows, item_rows, k):
    for query_id, query_code in sorted(query_rows):
        distances = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), item_id)
            for item_id, code in item_rows
            if len(code) == len(query_code)
        )
        for rank, (distance, item_id) in enumerate(distances[:k], 1):
            yield query_id, rank, item_id, distance


def test_nearest_sign_codes_matches_reference_sql(spark, small_tables):
    result_df = queries.nearest_sign_codes(spark, small_tables)
    assert_matches_sql(result_df, small_tables, queries.NEAREST_SIGN_CODES_SQL)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 150, "block_rows": 40}])
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(spark, sizes):
    rng = random.Random(0)
    codes = [rng.randbytes(width) for width in (1, 3, 8, 16) for _ in range(150)]
    codes += [codes[300]] * 300 + [b"\x00\x00", b"\xff\xff"]
    item_rows = list(zip(rng.sample(range(-2_000, 2_000), len(codes)), codes))
    query_rows = [*item_rows[::7], item_rows[-1], (9_000, b"no item has this length")]
    edge_cases = [
        (None, codes[0]),
        (9_001, None),
        (9_002, b""),
        item_rows[0],
        (item_rows[0][0], b"\xff\xff\xff"),
    ]
    queries_df, items_df = (
        samples.with_clashing_columns(
            create_dataframe(spark, rows + edge_cases, CODES_SCHEMA), "shard", "rank"
        )
        for rows in (query_rows, item_rows)
    )
    result_df = nearest_codes(queries_df, items_df, k=5, **sizes)
    assert in_order(result_df, "query_id", "rank") == list(
        brute_force_knn(query_rows, item_rows, 5)
    )


def test_matches_brute_force_with_shards_smaller_than_k_and_ties_across_rounds(spark):
    rng = random.Random(1)
    item_rows = [(item_id, rng.randbytes(1)) for item_id in range(-60, 60)]
    items_df = create_dataframe(spark, item_rows, CODES_SCHEMA)
    result_df = nearest_codes(items_df, items_df, k=12, shard_rows=6)
    assert in_order(result_df, "query_id", "rank") == list(
        brute_force_knn(item_rows, item_rows, 12)
    )


def test_later_shards_prune_candidates_outside_current_top_k(spark, configure):
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_queries, num_shards, k = 200, 64, 100
    items_df = spark.range(num_shards * k).selectExpr(
        "id", "unhex(left(md5(string(id)), 4)) AS code"
    )
    queries_df = items_df.filter(f"id < {num_queries}")
    num_shuffled_rows = count_shuffled_rows(
        spark, lambda: nearest_codes(queries_df, items_df, k, shard_rows=k).collect()
    )
    assert num_shuffled_rows < num_queries * num_shards * k / 3


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 0.1, 0.0, 0.0, 2.0], [], None]
    vectors_df = create_dataframe(
        spark, list(enumerate(vectors)), "id int, vector array<float>"
    )
    codes = in_order(vectors_df.select("id", sign_code("vector")), "id")
    assert codes == [(0, bytes([0b10000100, 0b10000000])), (1, b""), (2, None)]


def test_empty_queries_or_items_return_no_rows(spark):
    empty_df = create_dataframe(spark, [], CODES_SCHEMA)
    single_row_df = create_dataframe(spark, [(1, b"a")], CODES_SCHEMA)
    assert (
        nearest_codes(empty_df, single_row_df).isEmpty()
        and nearest_codes(single_row_df, empty_df).isEmpty()
    )
