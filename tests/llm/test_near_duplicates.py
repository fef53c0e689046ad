import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktide import storage
from clicktide.llm import queries
from clicktide.llm.components import connected_components
from clicktide.llm.minhash import ShingleSimilarity
from clicktide.llm.near_duplicates import near_duplicates
from clicktide.sources.literals import create_dataframe
from tests.helpers import in_order
from tests.llm import samples
from tests.llm.samples import replace_words, generate_text


def shingles(text, shingle_size):
    words = [word.encode().lower() for word in samples.extract_words(text)]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(texts, shingle_size, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    component_ids = samples.find_connected_components(shingle_sets, edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in sorted(shingle_sets)
    ]


def test_query_matches_brute_force(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in samples.read_table_rows(small_tables, "documents")
    }
    expected = brute_force_near_duplicates(texts, 3, 85)
    assert not all(is_kept for *_, is_kept in expected)
    assert (
        in_order(queries.near_duplicate_groups(spark, small_tables), "doc_id")
        == expected
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = generate_text(1, 60_000)
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    cases = ["Ab cd", "aB\tCD", "É", "é", long_text, replace_words(long_text, 2, 50)]
    texts = dict(enumerate([*samples.EDGE_CASE_TEXTS * 2, *boundary_texts, *cases], -3))
    rows = [*texts.items(), (0, "x"), (0, "a lesser text"), (None, "x")]
    docs = create_dataframe(spark, rows, samples.TEXTS_SCHEMA)
    result_df = near_duplicates(
        samples.with_clashing_columns(docs, "digest", "component", "kept")
    )
    assert in_order(result_df, "doc_id") == brute_force_near_duplicates(texts, 5, 80)


def test_tiling_long_candidate_lists_preserves_all_edges(spark, as_if_large):
    # Most variants are too dissimilar to match each other, but many match the original, which is
    # absent from most tiles in the ring.
    original = generate_text(3, 120)
    variants = [replace_words(original, seed, 2 + seed % 2) for seed in range(60)]
    texts = [
        *variants,
        original,
        *[original.upper()] * 5,
        *[variants[0]] * 40,
        generate_text(4, 50),
    ]
    result_df = near_duplicates(samples.corpus(spark, texts), tile_places=6)
    assert in_order(result_df, "doc_id") == brute_force_near_duplicates(
        dict(enumerate(texts)), 5, 80
    )


def test_handles_empty_table(spark):
    result_df = near_duplicates(samples.corpus(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_minhash_collisions_follow_binomial_distribution():
    similarity = ShingleSimilarity(shingle_words=1)
    texts = [
        " ".join(f"{n}-{w}" for w in range(size))
        for n in range(2_000)
        for size in (100, 80)
    ]
    signatures = (
        similarity.sketch(pa.array(texts)).field("signature").flatten().to_numpy()
    )
    first, second = signatures.reshape(-1, 2, similarity.coordinates).transpose(1, 0, 2)
    collisions = (first == second).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * similarity.coordinates, rel=0.01)
    assert np.var(collisions) == pytest.approx(0.16 * similarity.coordinates, rel=0.15)
    assert collisions.min() >= similarity.least_collisions


def test_finds_connected_components_spanning_many_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], leaf) for leaf in nodes[201:]),
    ]
    with storage.Stages("test") as stages:
        result_df = connected_components(
            create_dataframe(spark, edges, "a bigint, b bigint"), stages, 80
        )
        assert dict(result_df.collect()) == samples.find_connected_components(
            {*sum(edges, ())}, edges
        )
