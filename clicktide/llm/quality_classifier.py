"""A document quality classifier that combines text features with a site-level prior.

A logistic regression gives a likelihood ratio for each text. The prior is the proportion of
good documents under the same path, shrunk toward the host's proportion, which is in turn shrunk
toward the corpus mean. Each level's shrinkage is estimated from its between-group variance
(empirical Bayes), so uninformative sites do not affect the score.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    try_parse_url,
)

from clicktide import storage
from clicktide.llm.corpus import sample_rows, resolve_quality_labels
from clicktide.llm.text_statistics import normalised_ratios, with_statistics
from clicktide.operators.skew import lookup_join

_NEWTON_STEPS = 25
_L2_PENALTY = 1.0
# Bounds on the prior weight given to a level's parent, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9


def url_host(url: Column | str) -> Column:
    return lower(try_parse_url(url, lit("HOST")))


def url_section(url: Column | str) -> Column:
    """Extract the top-level directory of a URL's path."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    training_rows: int = 50_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document is good.

    Returns one row per input row, regardless of its id: ``doc_id``, ``host``, ``path``,
    ``text_quality`` (from the text alone), ``host_quality`` and ``path_quality`` (posterior
    proportions of good documents), ``quality`` (the combined score) and ``kept``
    (``quality >= threshold``). A null text, host or path is treated as empty. Other columns are
    ignored.

    The regression is fitted on at most ``training_rows`` labelled documents (``doc_id``,
    ``quality`` 0 or 1). Site proportions cover all documents, using the label if present and the
    prediction otherwise, but exclude the document being scored (leave-one-out). Without labels,
    every probability is 0.5.
    """
    host, path = (coalesce(level.cast("string"), lit("")) for level in (host, path))
    doc_stats = with_statistics(docs, "doc_id", host.alias("host"), path.alias("path"))
    doc_stats = storage.materialize(
        doc_stats.join(resolve_quality_labels(labels), "doc_id", "left")
    )
    model = TextModel.fit(doc_stats.filter(isnotnull("good")), training_rows)

    scored = doc_stats.withColumn("log_odds", model.log_odds())
    scored = scored.withColumn("text_quality", _sigmoid(col("log_odds")))
    scored = scored.withColumn(
        "good", coalesce(col("good").cast("double"), "text_quality")
    )
    log_likelihood_ratio = col("log_odds") - model.prior_log_odds
    site_log_odds = log(col("path_quality") / (1 - col("path_quality")))
    return (
        with_site_posteriors(scored)
        .withColumn("quality", _sigmoid(log_likelihood_ratio + site_log_odds))
        .select(
            "doc_id",
            "host",
            "path",
            "text_quality",
            "host_quality",
            "path_quality",
            "quality",
        )
        .withColumn("kept", col("quality") >= threshold)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class TextModel:
    """A logistic regression on text statistics, with the prior log odds of its training set."""

    weights: list[float]
    bias: float
    prior_log_odds: float

    @classmethod
    def fit(cls, labelled: DataFrame, max_rows: int) -> "TextModel":
        table = (
            sample_rows(labelled, max_rows)
            .select(col("good").cast("double"), *normalised_ratios())
            .toArrow()
        )
        labels, *features = (column.to_numpy() for column in table.columns)
        if not len(labels):
            return cls([0.0] * len(features), 0.0, 0.0)

        means = np.mean(features, axis=1)
        stds = np.maximum(np.std(features, axis=1), 0.01)
        inputs = np.column_stack(
            [np.ones(len(labels)), (np.transpose(features) - means) / stds]
        )
        weights = np.zeros(inputs.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(inputs @ weights / 2)) / 2
            gradient = inputs.T @ (probs - labels) + _L2_PENALTY * weights
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
                len(weights)
            )
            weights -= np.linalg.solve(hessian, gradient)
        unscaled_weights = weights[1:] / stds
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return cls(
            unscaled_weights.tolist(),
            float(weights[0] - unscaled_weights @ means),
            math.log(prior_odds),
        )

    def log_odds(self) -> Column:
        terms = (
            feature * weight
            for feature, weight in zip(normalised_ratios(), self.weights)
        )
        return sum(terms, lit(self.bias))


def with_site_posteriors(docs: DataFrame) -> DataFrame:
    """Add ``host_quality`` and ``path_quality`` to a DataFrame of ``host``, ``path`` and ``good``.

    Both are leave-one-out posterior means. The input is read more than once.
    """
    with storage.Stages("sites") as stages:
        path_stats = stages.store(
            docs.groupBy("host", "path").agg(
                count("*").cast("double").alias("path_rows"),
                F.sum("good").alias("path_good"),
                F.sum(col("good") ** 2).alias("squares"),
            )
        )
        host_stats = stages.store(
            path_stats.groupBy("host").agg(
                F.sum("path_rows").alias("host_rows"),
                F.sum("path_good").alias("host_good"),
            )
        )
        site_stats = storage.materialize(
            lookup_join(path_stats, host_stats, ["host"]), "sites"
        )
    global_mean, host_prior_weight, path_prior_weight = _estimate_hyperparameters(
        site_stats
    )

    good, path_rows, path_good, host_rows, host_good = map(
        col, ("good", "path_rows", "path_good", "host_rows", "host_good")
    )
    # A path's prior mean is estimated from its sibling paths, so its weight allows for that uncertainty.
    sibling_weight = host_rows - path_rows + host_prior_weight
    sibling_mean = (
        host_good - path_good + host_prior_weight * global_mean
    ) / sibling_weight
    effective_weight = 1 / (1 / path_prior_weight + 1 / sibling_weight)
    return lookup_join(docs, site_stats, ["host", "path"]).select(
        *docs.columns,
        _posterior_mean(
            host_good - good, host_rows - 1, global_mean, host_prior_weight
        ).alias("host_quality"),
        _posterior_mean(
            path_good - good, path_rows - 1, sibling_mean, effective_weight
        ).alias("path_quality"),
    )


def _posterior_mean(
    successes: Column, trials: Column, prior: Column | float, weight: Column | float
) -> Column:
    """Compute a beta-binomial posterior mean, clamped so that rounding cannot yield 0 or 1."""
    posterior = prior + (successes - trials * prior) / (trials + weight)
    return least(greatest(posterior, lit(1e-9)), lit(1 - 1e-9))


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global mean and the host and path prior weights using nested ANOVA."""
    sums = site_stats.selectExpr(
        "sum(path_rows) AS rows",
        "count(*) AS paths",
        "round(sum(path_rows / host_rows)) AS hosts",
        "sum(path_good) AS good",
        "sum(squares) AS by_row",
        "sum(path_good * path_good / path_rows) AS by_path",
        "sum(path_good * host_good / host_rows) AS by_host",
        "sum(path_rows * path_rows / host_rows) AS paths_in_hosts",
        "sum(path_rows * path_rows) AS path_sizes",
        "sum(path_rows * host_rows) AS host_sizes",
    ).first()
    if not sums.paths:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR
    global_mean = (sums.good + 1) / (sums.rows + 2)
    within_variance, path_variance, host_variance = (
        global_mean * (1 - global_mean),
        0.0,
        0.0,
    )
    if sums.rows > sums.paths:
        within_variance = (sums.by_row - sums.by_path) / (sums.rows - sums.paths)
    if sums.paths > sums.hosts:
        excess = (
            sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_variance
        )
        path_variance = max(excess / (sums.rows - sums.paths_in_hosts), 0.0)
    if sums.hosts > 1:
        excess = (
            sums.by_host - sums.good**2 / sums.rows - (sums.hosts - 1) * within_variance
        )
        excess -= (sums.paths_in_hosts - sums.path_sizes / sums.rows) * path_variance
        host_variance = excess / (sums.rows - sums.host_sizes / sums.rows)

    def compute_prior_weight(between_variance: float) -> float:
        weight = (
            within_variance / between_variance
            if between_variance > 0
            else _STRONGEST_PRIOR
        )
        return min(max(weight, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    return (
        global_mean,
        compute_prior_weight(host_variance),
        compute_prior_weight(path_variance),
    )
