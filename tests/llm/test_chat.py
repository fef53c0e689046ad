"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clicktide.llm import chat, queries
from clicktide.sources.literals import create_dataframe
from tests.llm import samples

TURNS_SCHEMA = queries.CONVERSATIONS.schema


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def collect_audit_rows(turns_df):
    return {
        tuple(row)
        for row in chat.audit_formatting(turns_df).drop("formatted_chars").collect()
    }


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "é😀"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", "<|x"),
    ]
    (result,) = chat.format_conversations(
        create_dataframe(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert result.formatted == (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\né😀<|im_sep|><\\|x<|im_end|>\n"
    )
    assert [result.formatted[start:stop] for start, stop in result.loss_spans] == [
        "é😀",
        "<\\|x",
    ]


def test_adversarial_texts_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        chat.START,
        chat.END,
        chat.SEPARATOR,
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "im_end|>",
        "é",
    ]
    roles = ["user", "assistant", "assistant", None, "", f"a b\n{chat.END}%"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)]
    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in [
            *texts,
            *samples.EDGE_CASE_TEXTS,
            samples.generate_text(1, 100_000),
        ]
    ]
    rows += rows[:50]
    turns_df = samples.with_clashing_columns(
        create_dataframe(spark, rows, TURNS_SCHEMA), "piece", "turns"
    )
    assert collect_audit_rows(turns_df) == set(compute_expected_digests(rows))


def test_long_conversation_is_chunked_losslessly(spark):
    rows = [
        (7, turn, ["user", "assistant"][turn // 3 % 2], f"t{turn}")
        for turn in range(3_000)
    ]
    turns_df = create_dataframe(spark, rows, TURNS_SCHEMA)
    chunk_sizes_df = chat.format_conversations(turns_df).select(
        F.size(chat.parse_turns(col("formatted")))
    )
    assert sorted(size for (size,) in chunk_sizes_df.collect()) == [440, *[512] * 5]
    assert collect_audit_rows(turns_df) == set(compute_expected_digests(rows))


def get_chunk_sizes(turns_df, **options):
    chunks_df = chat.format_conversations(turns_df, **options).orderBy(
        "conv_id", "piece"
    )
    return [
        size
        for (size,) in chunks_df.select(F.size(chat.parse_turns("formatted"))).collect()
    ]


def test_turn_numbers_only_affect_ordering(spark):
    rows = [(1, turn, "user", "Hi") for turn in (-5_000, 0, 1_741_000_000_000, None)]
    (result,) = chat.format_conversations(
        create_dataframe(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert (result.piece, result.formatted.count(chat.START)) == (0, 1)


def test_chunk_size_is_bounded_with_tied_turn_numbers_and_long_texts(spark):
    tied_rows = [(1, None, "user", f"t{n % 7}") for n in range(25)]
    long_rows = [(2, n, "assistant", "x" * 10_000) for n in range(5)]
    turns_df = create_dataframe(spark, tied_rows + long_rows, TURNS_SCHEMA)
    assert get_chunk_sizes(turns_df, piece_turns=10) == [10, 10, 5, 2, 2, 1]


def test_hot_key_splitting_produces_same_chunks(spark, as_if_large):
    rows = [
        (7, n // 2, ["user", "assistant"][n % 3 % 2], f"t{n}") for n in range(1_200)
    ]
    rows += [(None, 0, "user", "Hi"), (8, 0, "user", "Hi")]
    turns_df = create_dataframe(spark, rows, TURNS_SCHEMA)
    assert get_chunk_sizes(turns_df) == [1, 512, 512, 176, 1]
    assert collect_audit_rows(turns_df) == set(compute_expected_digests(rows))


def test_stored_conversations_use_one_shuffle_and_no_python_udfs(
    spark, small_tables, capsys
):
    turns_df = queries.CONVERSATIONS.read(spark, small_tables)
    chat.audit_formatting(turns_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert collect_audit_rows(turns_df) == set(
        compute_expected_digests(turns_df.collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_audit_rows(create_dataframe(spark, [], TURNS_SCHEMA)) == set()
