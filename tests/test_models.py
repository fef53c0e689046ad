"""Tests comparing models with simple baselines on held-out traffic."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, islice
from statistics import fmean

import numpy as np
import pytest

from clicktide.functions.urls import SHOP_PAGES
from clicktide.models import checkout, forecast, next_page
from clicktide.models.recommendations import recommend
from clicktide.models.robots import robot_scores, exclude_robots
from clicktide.models.segments import segment_users
from clicktide.plans import models
from clicktide.plans import sql_parts as sql
from clicktide.plans.models import CUTOFF_MS
from clicktide.sources.literals import create_dataframe
from clicktide.sources.tables import CLICK_LOG, CLICK_SCHEMA
from tests.helpers import connect_duckdb, add_sequence_numbers, write_table


def fetch_rows(tables, statement):
    return connect_duckdb(tables).sql(statement).fetchall()


def create_clicks_df(spark, rows):
    return create_dataframe(spark, add_sequence_numbers(rows), CLICK_SCHEMA)


def test_next_page_is_as_accurate_as_most_frequent_successor_baseline(
    spark, medium_tables
):
    transitions = fetch_rows(
        medium_tables,
        f"""SELECT seq, page, lead(page) OVER visit AS next_page, ts_ms, lead(ts_ms) OVER visit
        FROM {sql.SESSION_CLICKS}
        WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY click_no)
        QUALIFY next_page IS NOT NULL""",
    )
    train_counts = Counter(row[1:3] for row in transitions if row[4] < CUTOFF_MS)
    top_successors = {
        page: successor for (page, successor), _ in reversed(train_counts.most_common())
    }

    rows = models.next_page_model(spark, medium_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        row[:3] for row in transitions if row[3] >= CUTOFF_MS
    )
    accuracy = fmean(row.predicted_page == row.next_page for row in rows)
    assert (
        accuracy
        >= fmean(top_successors.get(row.page) == row.next_page for row in rows) - 0.02
    )


def test_next_page_uses_previous_page_and_trains_only_before_cutoff(spark):
    def make_clicks(paths, start_ms):
        return [
            (f"user{i}", url, start_ms + step)
            for i, path in enumerate(paths)
            for step, url in enumerate(path)
        ]

    train_clicks = make_clicks(["axb"] * 20 + ["cxd"] * 10, 0)
    held_out_clicks = make_clicks(["cxe"] * 50 + ["axb"], 10**6)
    predictions_df = next_page.backtest(
        create_clicks_df(spark, train_clicks + held_out_clicks), 10**6
    ).filter("page = 'x'")
    assert {row[2:] for row in predictions_df.collect()} == {("e", "d"), ("b", "b")}


def test_checkout_brier_score_is_close_to_landing_page_baseline(spark, medium_tables):
    sessions = fetch_rows(
        medium_tables,
        f"""SELECT user_id, min(ts_ms), bool_or(page = './pay'), arg_min(page, click_no), max(ts_ms)
        FROM {sql.SESSION_CLICKS} GROUP BY user_id, session_no""",
    )
    outcomes = defaultdict(list)
    for _, _, paid, page, last_ms in sessions:
        if last_ms < CUTOFF_MS - 60_000:
            outcomes[page].append(paid)
            outcomes[None].append(paid)
    conversion_rates = {page: fmean(paid) for page, paid in outcomes.items()}
    held_out = [session for session in sessions if session[1] >= CUTOFF_MS]
    baseline_brier = fmean(
        (paid - conversion_rates.get(page, conversion_rates[None])) ** 2
        for _, _, paid, page, _ in held_out
    )

    rows = models.session_checkout_model(spark, medium_tables).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        session[:3] for session in held_out
    )
    assert all(0 <= row.pay_probability <= 1 for row in rows)
    assert (
        fmean((row.reached_pay - row.pay_probability) ** 2 for row in rows)
        <= 1.04 * baseline_brier
    )


def test_checkout_probability_uses_user_history_without_target_leakage(spark):
    def make_session_clicks(user_id, hour, paid):
        return [
            (user_id, url, hour * 3_600_000) for url in ["", "./pay?ok"][: 1 + paid]
        ]

    sessions = [
        (user_id, hour, user_id == "buyer")
        for user_id in ("buyer", "")
        for hour in range(-20, 0)
    ]
    sessions += [
        ("buyer", 0, False),
        ("", 0, True),
        ("new payer", 0, True),
        ("new", 0, False),
    ]
    clicks = [
        click for session in sessions for click in make_session_clicks(*session)
    ] + [("new", None, 1)]
    rows = checkout.backtest(create_clicks_df(spark, clicks), cutoff_ms=0).collect()

    probabilities = {row.user_id: row.pay_probability for row in rows}
    assert probabilities["buyer"] > 0.9 and probabilities[""] < 0.1
    assert probabilities["new payer"] == probabilities["new"] == pytest.approx(0.5)


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, medium_tables):
    count_exprs = ", ".join(f"count(*) FILTER (page = '{page}')" for page in SHOP_PAGES)
    users = fetch_rows(
        medium_tables,
        f"SELECT user_id, [{count_exprs}] FROM {sql.COMPLETE_CLICKS} GROUP BY 1",
    )
    profiles = {
        user_id: np.array(page_counts)
        for user_id, page_counts in users
        if any(page_counts)
    }
    rows = models.user_segments(spark, medium_tables).collect()
    assert {row.user_id: row.clicks for row in rows} == {
        u: p.sum() for u, p in profiles.items()
    }

    points = np.array([profiles[row.user_id] / row.clicks for row in rows])
    inertias = []
    for seed in range(10):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(50):
            labels = squared_distances(points, labels).argmin(axis=1)
        inertias.append(squared_distances(points, labels).min(axis=1).sum())

    segments = np.array([row.segment for row in rows])
    distances = squared_distances(points, segments)
    assert set(segments) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert distances[np.arange(len(rows)), segments].sum() <= 1.25 * min(inertias)


@pytest.mark.parametrize("profiles", [1, 4])
def test_few_distinct_profiles_get_one_segment_each(spark, profiles):
    clicks = [
        (f"{page}{n}", page, 0)
        for page in SHOP_PAGES[:profiles]
        for n in range(len(page))
    ]
    rows = segment_users(create_clicks_df(spark, clicks)).collect()
    assert len({(row.user_id[:-1], row.segment) for row in rows}) == profiles
    assert len({row.segment for row in rows}) == profiles


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    views = fetch_rows(
        medium_tables,
        f"""SELECT user_id, url, min(ts_ms) < {CUTOFF_MS} FROM {sql.COMPLETE_CLICKS}
        WHERE regexp_full_match(url, '[.]/ware[?]id=[0-9]+') GROUP BY ALL""",
    )
    train_urls = defaultdict(set)
    held_out_urls = defaultdict(set)
    recommended_urls = defaultdict(set)
    for user_id, url, in_training in views:
        (train_urls if in_training else held_out_urls)[user_id].add(url)
    viewer_counts = Counter(url for urls in train_urls.values() for url in urls)
    ranked_urls = sorted(viewer_counts, key=lambda url: (-viewer_counts[url], url))

    rows = models.product_recommendations(spark, medium_tables).collect()
    for row in rows:
        recommended_urls[row.user_id].add(row.product_url)
    assert sorted(row[:2] for row in rows) == [
        (u, rank) for u in sorted(train_urls) for rank in range(1, 6)
    ]
    assert all(
        len(urls & viewer_counts.keys() - train_urls[user_id]) == 5
        for user_id, urls in recommended_urls.items()
    )

    returning_users = train_urls.keys() & held_out_urls.keys()
    baseline_urls = {
        u: set(islice((url for url in ranked_urls if url not in train_urls[u]), 5))
        for u in returning_users
    }
    model_hits, baseline_hits = (
        sum(bool(urls_by_user[u] & held_out_urls[u]) for u in returning_users)
        for urls_by_user in (recommended_urls, baseline_urls)
    )
    assert model_hits > baseline_hits


def test_recommends_remaining_products_when_few_are_unseen(spark, as_if_large):
    views = (
        [("all", n) for n in range(30)]
        + [("most", n) for n in range(28)]
        + [("one", 0)]
    )
    rows = recommend(
        create_clicks_df(spark, [(user, f"./ware?id={n}", 0) for user, n in views])
    ).collect()
    assert Counter(row.user_id for row in rows) == {"most": 2, "one": 5}
    assert {row[2] for row in rows if row.user_id == "most"} == {
        "./ware?id=28",
        "./ware?id=29",
    }


def test_forecast_error_is_close_to_hour_of_day_mean_baseline(spark, medium_tables):
    hourly_counts = fetch_rows(
        medium_tables,
        f"""SELECT {sql.PAGE}, ({sql.floor_to_interval("ts_ms", 3_600_000)} - {CUTOFF_MS}) // 3600000,
            count(*)
        FROM {sql.TIMED_CLICKS} WHERE url IS NOT NULL GROUP BY ALL""",
    )
    views = Counter({(page, hour): count for page, hour, count in hourly_counts})
    pages = {page for page, hour in views if -120 <= hour < 0}
    expected_keys = [(page, hour) for page in sorted(pages) for hour in range(48)]
    baseline_error = sum(
        abs(
            views[page, hour]
            - fmean(views[page, hour % 24 - 24 * day] for day in range(1, 6))
        )
        for page, hour in expected_keys
    )

    rows = sorted(models.hourly_traffic_forecast(spark, medium_tables).collect())
    assert [row[:3] for row in rows] == [
        (page, CUTOFF_MS + 3_600_000 * hour, views[page, hour])
        for page, hour in expected_keys
    ]
    assert all(row.forecast_views >= 0 for row in rows)
    assert (
        sum(abs(row.actual_views - row.forecast_views) for row in rows)
        <= 1.25 * baseline_error
    )


def test_forecast_reproduces_daily_seasonality_without_data_leakage(spark):
    daily_clicks = [
        (None, "?x", (24 * day + 3) * 3_600_000)
        for day in range(-5, 0)
        for _ in range(2)
    ]
    other_clicks = [("a", "", 3_600_000)] * 7 + [
        ("a", "./new", 0),
        ("a", None, -1),
        ("a", "", None),
    ]
    rows = forecast.backtest(
        create_clicks_df(spark, daily_clicks + other_clicks), cutoff_ms=0
    ).collect()
    nonzero_hours = {
        row.hour_start_ms // 3_600_000: row[2:] for row in rows if any(row[2:])
    }
    assert [row.page for row in rows] == [""] * 48
    assert nonzero_hours == {1: (7, 0.0), 3: (0, 2.0), 27: (0, 2.0)}


def test_robot_detection_flags_crawlers_but_not_readers_or_shared_accounts(
    spark, tmp_path
):
    rng = random.Random(3)

    def make_clicks(user_id, min_gap_ms, max_gap_ms, pages, num_clicks=200):
        timestamps = accumulate(
            rng.randint(min_gap_ms, max_gap_ms) for _ in range(num_clicks)
        )
        return [
            (user_id, f"{rng.choice(pages)}?n={n}", ts_ms)
            for n, ts_ms in enumerate(timestamps)
        ]

    rows = [
        *make_clicks("fast crawler", 10, 400, ["./ware"], num_clicks=500),
        *make_clicks("polite crawler", 9_900, 10_100, ["./ware"]),
        *make_clicks("shared account", 10, 400, SHOP_PAGES, num_clicks=300),
        *make_clicks("reader", 3_000, 25_000, ["./guide"]),
        *make_clicks("double click", 10, 50, ["./ware"], num_clicks=3),
        *[("resender", "./start", 0)] * 100,
        (None, "./start", 0),
    ]
    write_table(CLICK_LOG.path(tmp_path), add_sequence_numbers(rows), CLICK_SCHEMA)
    clicks_df = CLICK_LOG.read(spark, tmp_path)
    scores_df = robot_scores(clicks_df)

    robot_ids = {row.user_id for row in scores_df.collect() if row.is_robot}
    assert robot_ids == {"fast crawler", "polite crawler"}
    assert exclude_robots(clicks_df, scores_df).count() == len(rows) - 700
    assert models.human_hourly_leaders(spark, tmp_path).first()[2:4] == (
        "shared account",
        300,
    )


@pytest.mark.parametrize(
    "query",
    [
        models.next_page_model,
        models.session_checkout_model,
        models.user_segments,
        models.product_recommendations,
        models.hourly_traffic_forecast,
        models.robot_user_scores,
    ],
)
def test_models_handle_edge_cases_and_empty_input(spark, awkward, empty_tables, query):
    values = [value for row in query(spark, awkward).collect() for value in row]
    assert values and None not in values
    assert all(np.isfinite(value) for value in values if isinstance(value, float))
    assert query(spark, empty_tables).collect() == []
