"""Tests for message redelivery, offset commits and Kafka record conversion."""

import json
from dataclasses import replace
from datetime import UTC, datetime

from clicktide.jobs import topics as jobs
from clicktide.sinks.folders import to_struct_type
from clicktide.sources import topics
from clicktide.sources.literals import create_dataframe
from clicktide.sources.tables import COMMIT_SCHEMA, RECORD_SCHEMA
from tests.helpers import in_order, write_table


def make_record(offset, text, partition=0, second=0):
    return (
        offset,
        "clicks",
        partition,
        None,
        text.encode(),
        datetime.fromtimestamp(second, UTC),
        0,
    )


def test_deduplicates_messages_redelivered_after_restart(spark, stream):
    stream.add([make_record(1, "a"), make_record(1, "a")], RECORD_SCHEMA)
    jobs.store_messages(spark, stream.run())
    stream.add(
        [
            make_record(10**12, "a"),
            make_record(1, "a"),
            make_record(1, "b", partition=1),
        ],
        RECORD_SCHEMA,
    )
    stored_df = jobs.store_messages(spark, stream.run()).select(
        "partition_id", "msg_offset"
    )
    assert sorted(stored_df.collect()) == [(0, 1), (0, 10**12), (1, 1)]


def test_publishes_only_changed_counts_and_quarantines_malformed_records_once(
    spark, stream
):
    first_batch = [
        make_record(1, "a, x, 5"),
        make_record(2, "a, y, 5"),
        make_record(3, "junk"),
    ]
    stream.add(first_batch, RECORD_SCHEMA)
    jobs.publish_page_views(spark, stream.run())
    stream.add([*first_batch, make_record(4, "a, x, 5")], RECORD_SCHEMA)
    assert sorted(jobs.publish_page_views(spark, stream.run()).collect()) == [
        ("x", 0, 2),
        ("y", 0, 1),
    ]

    (update,) = spark.read.parquet(
        str(stream.output / "topic" / "batch_id=1")
    ).collect()
    assert (json.loads(update.msg_key), update.msg_value) == (
        {"url": "x", "window_start_ms": 0},
        b"2",
    )
    quarantine_df = spark.read.parquet(str(stream.output / "quarantine")).drop(
        "batch_id"
    )
    assert quarantine_df.collect() == [("clicks", 0, 3, b"junk", "few_fields")]


def test_consumer_group_resumes_from_committed_offsets_without_rereading(spark, stream):
    rewound_commits = [
        (1, "g", "clicks", 0, 9),
        (2, "g", "clicks", 0, 2),
        (3, "other", "clicks", 1, 0),
    ]
    commit_log = write_table(
        stream.folder / "commits.parquet", rewound_commits, COMMIT_SCHEMA
    )
    old_records = [
        make_record(1, "read"),
        make_record(1, "old", partition=1),
        make_record(1, "old", partition=2),
    ]
    stream.add(
        [
            *old_records,
            make_record(2, "unread"),
            make_record(5, "new", partition=1, second=60),
        ],
        RECORD_SCHEMA,
    )

    def consume(run_name):
        run_dir = stream.folder / run_name
        run = replace(
            stream.run(), output=f"{run_dir}/output", checkpoint=f"{run_dir}/checkpoint"
        )
        messages_df = jobs.consume_from_commits(
            spark,
            run,
            "clicks",
            "g",
            commit_log,
            str(stream.folder / "new"),
            now_ms=30_000,
        )
        return in_order(messages_df, "partition_id")

    assert consume("first") == [(0, 2, "commit", "unread"), (1, 5, "latest", "new")]
    assert consume("second") == []
    stream.add([make_record(2, "next", partition=2)], RECORD_SCHEMA)
    assert consume("third") == [(2, 2, "commit", "next")]


def test_consumer_groups_read_independently(spark, stream):
    stream.add([make_record(1, "a")], RECORD_SCHEMA)
    for group_id in ("one", "one", "two/2"):
        assert jobs.consume(spark, stream.run(), "clicks", group_id).collect() == [
            (0, 1, "Kafka> a")
        ]


def test_builds_consumer_options_from_kafka_uri():
    assert topics.parse_bootstrap_servers("/data/records") is None
    servers = topics.parse_bootstrap_servers(
        "kafka://one.example:9092,two.example:9092"
    )
    assert topics.consumer_options(servers, "clicks", "g", "latest") == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "clicks",
        "kafka.group.id": "g",
        "startingOffsets": "latest",
    }


def test_converts_commits_to_starting_offsets_and_pushdown_filters(
    spark, stream, configure, capsys
):
    starting_offsets = topics.format_starting_offsets("clicks", 3, {0: 7, 2: 9})
    assert json.loads(starting_offsets) == {"clicks": {"0": 7, "1": -1, "2": 9}}

    configure("spark.sql.maxMetadataStringLength", 1_000)
    stream.add(
        [make_record(6, "a"), make_record(7, "b"), make_record(1, "c", partition=1)],
        RECORD_SCHEMA,
    )
    unread_df = spark.read.parquet(str(stream.source)).filter(
        topics.build_offset_predicate([(0, 7), (2, 9)])
    )
    unread_df.explain()
    assert "GreaterThanOrEqual(msg_offset,7)" in capsys.readouterr().out
    assert sorted(row.msg_offset for row in unread_df.collect()) == [1, 7]


def test_converts_records_to_and_from_kafka_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    row_without_timestamp = (
        b"k",
        b"v",
        "clicks",
        3,
        7,
        datetime.fromtimestamp(-0.001, UTC),
        -1,
    )
    records_df = topics.from_kafka(
        create_dataframe(spark, [row_without_timestamp], kafka_schema)
    )
    assert records_df.schema == to_struct_type(RECORD_SCHEMA)
    assert records_df.collect() == [(7, "clicks", 3, b"k", b"v", None, -1)]
    assert topics.to_kafka(records_df).first().asDict() == {
        "topic": "clicks",
        "key": b"k",
        "value": b"v",
    }
