import hashlib
import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.repeated_passages import remove_repeats
from clicktide.llm.suffix_array import permuted_lcp, predecessors, build_suffix_array
from clicktide.sources.literals import create_dataframe
from tests.helpers import in_order
from tests.llm import samples
from tests.llm.samples import replace_words, generate_text


def brute_force_repeated_passages(texts, min_bytes):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data):
        return (
            hash(data[start : start + min_bytes])
            for start in range(len(data) - min_bytes + 1)
        )

    hash_counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    for doc_id, data in sorted(encoded.items()):
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_suffix_array_and_lcp_match_brute_force(symbols, copies, max_lcp):
    text = bytes(symbols) * copies
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prev_suffixes = predecessors(suffix_array)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in enumerate(prev_suffixes)
    ]
    assert permuted_lcp(data, prev_suffixes, max_lcp).tolist() == [
        min(n, max_lcp) for n in expected_lcp
    ]


def test_induced_sorting_with_a_large_reduced_alphabet():
    text = np.random.default_rng(0).bytes(120_000)
    text += text[:60]
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 80])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_query_matches_brute_force(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in samples.read_table_rows(small_tables, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeated_passages(
            texts, 400
        )
    ]
    assert any(row[2] for row in expected)
    assert (
        in_order(queries.repeated_passage_removal(spark, small_tables), "doc_id")
        == expected
    )


def test_handles_edge_cases_and_boilerplate_across_many_small_shards(
    spark, as_if_large
):
    passage = generate_text(1, 12)
    long_text = generate_text(2, 12_000)
    at_threshold = "0123456789abcdefghijklmnopqrstuv"
    below_threshold = "ZYXWVUTSRQPONMLKJIHGFEDCBA98765"
    cases = [
        *samples.EDGE_CASE_TEXTS * 2,
        *(
            f"{delimiter}{at_threshold}{delimiter}{below_threshold}{delimiter}"
            for delimiter in "<>"
        ),
        *(f"{delimiter}{passage}{delimiter}" for delimiter in "éè"),
        *(
            generate_text(seed, 5) + passage + generate_text(-seed, 5)
            for seed in range(10, 70)
        ),
        *[generate_text(3, 40)] * 30,
        *("a" * 32, "b" * 33, "xyz" * 300, at_threshold[:16], at_threshold[16:]),
        *(long_text, replace_words(long_text[30_000:36_000], 4, 90)),
    ]
    texts = dict(enumerate(cases, -3))
    rows = [*texts.items(), (0, "x"), (0, "a"), (None, "a" * 32)]
    docs = create_dataframe(spark, rows, samples.TEXTS_SCHEMA)
    docs = samples.with_clashing_columns(docs, "bytes", "base", "removed", "kept")
    result_df = remove_repeats(docs, min_bytes=32, shard_bytes=512)
    assert in_order(result_df, "doc_id") == list(
        brute_force_repeated_passages(texts, 32)
    )


def test_removes_long_periodic_text_and_retains_single_window(spark):
    texts = ["a" * 2_000_000 + "end", "b" * 399, "b" * 401, "c" * 400]
    result_df = remove_repeats(samples.corpus(spark, texts).coalesce(1)).select(
        "doc_id", "kept"
    )
    assert in_order(result_df, "doc_id") == list(
        enumerate([b"end", b"b" * 399, b"", b"c" * 400])
    )


def test_handles_empty_table(spark):
    result_df = remove_repeats(samples.corpus(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_bytes", "removed", "kept"]
        and result_df.isEmpty()
    )
