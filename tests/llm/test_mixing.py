from collections import Counter, defaultdict

import numpy as np
import pytest

from clicktide.llm import queries
from clicktide.llm.mixing import (
    ShardAllocationTree,
    plan_mixture,
    allocate_source_budgets,
)
from clicktide.sources.literals import create_dataframe
from tests.helpers import collect_multiset
from tests.llm import samples
from tests.llm.samples import index_by_id, generate_text, extract_words

TEXTS_WITH_SOURCE_SCHEMA = f"{samples.TEXTS_SCHEMA}, source string"


def assert_near_targets(report):
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2 + 0.5


def test_redistributes_budget_that_exceeds_source_capacity():
    sizes = {"a": 10, "b": 100, "c": 890, "unweighted": 5, "empty": 0}
    targets = allocate_source_budgets(
        sizes, {"a": 2, "b": 1, "c": 1, "empty": 1}, 1_000, max_passes=3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "unweighted": 0, "empty": 0}


def test_tree_assigns_each_block_once_and_balances_shards():
    tree = ShardAllocationTree((700, 0, 299, 1), shards=13, seed=1)
    assignments = list(tree.deal((shard,) for shard in range(13)))
    expected = [
        (source, block)
        for source, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected
    assert set(Counter(shard for *_, shard in assignments).values()) == {76, 77}


def test_source_block_count_per_shard_is_hypergeometric():
    counts = [
        ShardAllocationTree((300, 700), 10, seed).slots(3)[1][0]
        for seed in range(1_500)
    ]
    assert np.mean(counts) == pytest.approx(30, rel=0.02)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.15)


def test_query_respects_rotating_weights(spark, small_tables):
    docs = samples.read_table_rows(small_tables, "documents")
    report = index_by_id(queries.source_mixture(spark, small_tables))
    assert {doc_id: row.size for doc_id, row in report.items()} == {
        doc["doc_id"]: len(extract_words(doc["text"])) for doc in docs
    }
    assert_near_targets(report.values())
    sources = sorted(
        {(row.source, row.source_size, row.target) for row in report.values()}
    )
    assert sum(row[2] for row in sources) == pytest.approx(
        sum(row[1] for row in sources)
    )
    words_per_weight = max(
        target / (n % 3 + 1) for n, (*_, target) in enumerate(sources)
    )
    for n, (_, size, target) in enumerate(sources):
        assert target == pytest.approx(min(words_per_weight * (n % 3 + 1), 3 * size))


def test_handles_edge_cases_and_source_skew_deterministically(spark, configure):
    sources = ["hot"] * 4 + [None, "", "Z", "😀", "￿"]
    rows = [(n, generate_text(n, 5 + n % 40), sources[n % 9]) for n in range(360)]
    rows += [(-1 - n, text, "odd") for n, text in enumerate(samples.EDGE_CASE_TEXTS)]
    rows += [
        (900, None, "wordless"),
        (901, generate_text(0, 20_000), "hot"),
        rows[0],
        (None, "x", "hot"),
    ]
    docs = samples.with_clashing_columns(
        create_dataframe(spark, rows, TEXTS_WITH_SOURCE_SCHEMA), "size", "shard", "row"
    )
    mixture = plan_mixture(
        docs, queries.rotating_weights, block_words=200, shard_blocks=30
    )

    report = index_by_id(mixture.report())
    assert report.keys() == {row[0] for row in rows} - {None}
    assert_near_targets(report.values())
    mixed_rows = mixture.documents().collect()
    expected_copies = {
        doc_id: row.taken // row.size for doc_id, row in report.items() if row.taken
    }
    assert Counter(row.doc_id for row in mixed_rows) == expected_copies
    assert {row.size for row in mixed_rows} == {"extra"}
    sources_per_shard = Counter(
        shard for shard, _ in {(row.shard, row.source) for row in mixed_rows}
    )
    assert len(sources_per_shard) > 2 and min(sources_per_shard.values()) > 2

    configure("spark.sql.shuffle.partitions", 3)
    rerun = plan_mixture(docs.repartition(5), queries.rotating_weights, 1.0, 3, 200, 30)
    assert collect_multiset(rerun.schedule) == collect_multiset(mixture.schedule)


def test_handles_empty_table(spark):
    mixture = plan_mixture(
        create_dataframe(spark, [], TEXTS_WITH_SOURCE_SCHEMA), {"a": 1}
    )
    assert mixture.report().isEmpty() and mixture.documents().isEmpty()
