"""Quality filtering with two fixed rules and an isolation forest over text statistics."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from clicktide import storage
from clicktide.llm.corpus import sample_rows, resolve_quality_labels
from clicktide.llm.isolation_forest import IsolationForest
from clicktide.llm.text_statistics import normalised_ratios, with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_THRESHOLD_STEPS = 1_000


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = 20_000,
    trees: int = 100,
    tree_rows: int = 1_024,
    good_weight: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Flag texts that are too short, too repetitive, or statistically anomalous.

    Returns one row per input row, regardless of its id: ``doc_id``, the text statistics,
    ``base_failed`` (a fixed rule failed), ``kept`` and ``anomaly_score``. A null text has no words
    and fails. Other columns are ignored.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1. The forest is trained on at most
    ``training_rows`` good documents, since low-quality text is often common enough to look normal.
    The threshold minimises the error on all labelled documents, with false rejections weighted
    by ``good_weight``. If no document is labelled bad, the forest rejects nothing.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    with storage.Stages("quality-rules") as stages:
        doc_stats = with_statistics(docs, "doc_id").withColumn(
            "base_failed", base_failed
        )
        labelled = stages.store(
            doc_stats.join(resolve_quality_labels(labels), "doc_id", "left")
        )
        training_sample = sample_rows(
            labelled.filter("good AND NOT base_failed"), training_rows, seed
        )
        features = np.reshape(
            training_sample.select(*normalised_ratios()).collect(),
            (-1, len(normalised_ratios())),
        )
        forest = IsolationForest.grow(features, trees, tree_rows, seed)
        scored = storage.materialize(
            labelled.withColumn("anomaly_score", forest.score(normalised_ratios()))
        )
    threshold = calibrate_threshold(
        scored.filter("NOT base_failed AND good IS NOT NULL"), good_weight
    )
    passes_filters = ~col("base_failed") & (col("anomaly_score") <= threshold)
    return scored.select(
        *doc_stats.columns, passes_filters.alias("kept"), "anomaly_score"
    )


def calibrate_threshold(labelled: DataFrame, good_weight: float) -> float:
    """Choose the maximum accepted ``anomaly_score`` from a histogram of all labelled rows."""
    bucket = ceil(col("anomaly_score") * _THRESHOLD_STEPS)
    gain = F.sum(when(col("good"), good_weight).otherwise(-1.0))
    bucket_gains = dict(labelled.groupBy(bucket).agg(gain).collect())
    cumulative_gains = list(
        accumulate(
            bucket_gains.get(bucket, 0.0) for bucket in range(_THRESHOLD_STEPS + 1)
        )
    )
    best = np.flatnonzero(np.equal(cumulative_gains, max(cumulative_gains)))
    # Use the middle of a gap between good and bad scores to leave unlabelled rows a margin on both sides.
    return (
        1.0
        if best[-1] == _THRESHOLD_STEPS
        else float(best[len(best) // 2] / _THRESHOLD_STEPS)
    )
