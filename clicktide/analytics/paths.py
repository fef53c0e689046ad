"""Mining of frequent navigation paths of any length.

A *step* is a run of consecutive clicks on one page within a session. Whole sessions are never
collected, because a shared account's session can last for days. Instead, each step carries a
short lookahead of pages, so one aggregation counts all short paths. A path can be frequent only
if its prefix is (the Apriori property), so only occurrences of frequent paths that fill the
lookahead are extended, doubling the lookahead on each iteration.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from clicktide import storage
from clicktide.analytics.journeys import SESSION_GAP_MS, user_timelines
from clicktide.functions.times import div
from clicktide.operators.skew import lookup_join
from clicktide.operators.timeline import latest, total

_SESSION = ["user_id", "session_no"]
_LOOK_AHEAD = 8
_BLOCK_STEPS = 1_024


def frequent_paths(
    clicks: DataFrame,
    min_sessions: int = 5,
    one_in: int = 1_000,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Find paths of two or more steps that meet the minimum support.

    A path must occur in at least ``min_sessions`` sessions and at least ``1 / one_in`` of all
    sessions. Returns ``path_text`` (pages joined by ``#``), ``path_length``, ``sessions`` and
    ``session_share``.
    """
    with storage.Stages("paths") as stages:
        steps = stages.store(_with_lookahead_pages(_extract_steps(clicks, gap_ms)))
        total_sessions = steps.filter("opens").count()
        is_frequent = col("sessions") >= max(
            min_sessions, math.ceil(total_sessions / one_in)
        )

        results, candidates, prefix_length, lookahead = [], steps, 1, _LOOK_AHEAD
        while True:
            results.append(
                stages.store(
                    _count_paths(candidates, prefix_length).filter(is_frequent)
                )
            )
            longest_paths = (
                results[-1].filter(col("path_length") == lookahead).select("path_text")
            )
            if longest_paths.isEmpty():
                break
            candidate_paths = candidates.withColumn(
                "path_text", _format_path(col("pages"))
            )
            prefix_matches = lookup_join(
                candidate_paths, longest_paths, ["path_text"], "left_semi"
            )
            prefix_length, lookahead = lookahead, 2 * lookahead
            candidates = stages.store(
                _extend_lookahead(prefix_matches, steps, lookahead)
            )

        share = (col("sessions") / max(total_sessions, 1)).alias("session_share")
        return storage.materialize(
            reduce(DataFrame.union, results).select("*", share), "paths"
        )


def _format_path(pages: Column) -> Column:
    return array_join(pages, "#")


def _extract_steps(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Return the first click of each step, numbered per user. ``opens`` flags a session start."""
    is_new_session = coalesce(col("ts_ms") - col("before.ts_ms") > gap_ms, lit(True))
    is_new_step = is_new_session | (col("page") != col("before.page"))
    numbered = user_timelines(clicks, "page").scan_chain(
        {"before": latest(struct("ts_ms", "page")).before()},
        {
            "session_no": total(is_new_session.cast("int")),
            "step_no": total(is_new_step.cast("int")),
        },
    )
    return numbered.filter(is_new_step).select(
        *_SESSION, "step_no", "page", is_new_session.alias("opens")
    )


def _with_lookahead_pages(steps: DataFrame) -> DataFrame:
    """Add ``pages``, each step's page and the next few, by windowing over overlapping blocks."""
    primary_block, first_block = (
        div(col("step_no") - offset, _BLOCK_STEPS) for offset in (0, _LOOK_AHEAD - 1)
    )
    block_window = Window.partitionBy(*_SESSION, "block").orderBy("step_no")
    return (
        steps.withColumn("block", explode(sequence(first_block, primary_block)))
        .withColumn(
            "pages",
            collect_list("page").over(block_window.rowsBetween(0, _LOOK_AHEAD - 1)),
        )
        .filter(col("block") == primary_block)
        .drop("block", "page")
    )


def _count_paths(places: DataFrame, prefix_length: int) -> DataFrame:
    """Count distinct sessions for each prefix of ``pages`` longer than ``prefix_length``."""
    lengths = explode(sequence(lit(prefix_length + 1), size("pages")))
    return (
        places.filter(size("pages") > prefix_length)
        .withColumn("path_length", lengths)
        .groupBy(
            _format_path(F.slice("pages", 1, "path_length")).alias("path_text"),
            "path_length",
        )
        .agg(count_distinct(*_SESSION).alias("sessions"))
    )


def _extend_lookahead(places: DataFrame, steps: DataFrame, reach: int) -> DataFrame:
    """Extend the lookahead of each starting step in ``places`` to at most ``reach`` pages."""
    start_step = col("step_no")
    chunk_starts = explode(
        sequence(start_step, start_step + reach - 1, lit(_LOOK_AHEAD))
    )
    sorted_chunks = sort_array(collect_list(struct("step_no", "pages")))
    return (
        places.select(
            *_SESSION, start_step.alias("first"), chunk_starts.alias("step_no")
        )
        .join(steps, [*_SESSION, "step_no"])
        .groupBy(*_SESSION, "first")
        .agg(flatten(sorted_chunks["pages"]).alias("pages"))
        .withColumnRenamed("first", "step_no")
    )
