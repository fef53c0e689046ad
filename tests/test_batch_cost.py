"""Tests that the shuffle volume of a small batch does not grow with previously processed data."""

from datetime import UTC, datetime
from functools import partial

import pytest

from clicktide.jobs import custom, sql, topics, traffic, words
from clicktide.jobs.feeds import join_histories
from clicktide.plans.keyed_logic import LATEST_REQUEST_LOGIC
from clicktide.sources.tables import RECORD_SCHEMA
from tests.helpers import count_shuffled_rows

URL_VIEWS_SQL = f"SELECT url, COUNT(*) AS views FROM {sql.VIEW_NAME} GROUP BY url"


def add_clicks(feeds, numbers):
    feeds.requests.add([(n, f"user{n}", f"url{n}", n) for n in numbers])


def add_words(feeds, numbers):
    feeds.requests.add_text(" ".join(f"word{n}" for n in numbers))


def add_records(feeds, numbers):
    timestamp = datetime.fromtimestamp(0, UTC)
    records = [
        (n, "clicks", 0, None, b"a, url%d, 1" % n, timestamp, 0) for n in numbers
    ]
    feeds.requests.add(records, RECORD_SCHEMA)


def add_pairs(feeds, numbers):
    feeds.add(*([(n, f"key{n}", tag, n) for n in numbers] for tag in ("web", "done")))


def add_heartbeats(feeds, numbers):
    feeds.add(*([(n, "beat", tag, n) for n in numbers] for tag in ("web", "done")))


def wrap_single_source_job(job, **job_kwargs):
    return lambda spark, run, _: job(spark, run, **job_kwargs)


CASES = {
    "whole history": (add_pairs, join_histories),
    "one busy key": (
        add_heartbeats,
        partial(
            custom.process_feeds, logic=LATEST_REQUEST_LOGIC, result_id=["right_seq"]
        ),
    ),
    "word counts": (add_words, wrap_single_source_job(words.running_word_counts)),
    "topic counts": (add_records, wrap_single_source_job(topics.publish_page_views)),
    "changelog": (
        add_clicks,
        wrap_single_source_job(sql.query_changes, sql=URL_VIEWS_SQL, keys=["url"]),
    ),
    "sliding report": (add_clicks, wrap_single_source_job(traffic.sliding_clicks)),
}


@pytest.mark.parametrize("add, job", CASES.values(), ids=CASES)
def test_small_batch_does_not_shuffle_historical_rows(spark, feeds, add, job):
    add(feeds, range(20_000))
    feeds.run(spark, job)
    add(feeds, range(20_000, 20_005))
    assert 0 < count_shuffled_rows(spark, lambda: feeds.run(spark, job)) < 200
