import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clicktide.llm import queries
from clicktide.llm.isolation_forest import IsolationForest
from clicktide.llm.quality_classifier import classify_documents, url_host, url_section
from clicktide.llm.quality_rules import judge_documents
from clicktide.llm.text_statistics import count_statistics
from clicktide.sources.literals import create_dataframe
from tests.llm import samples
from tests.llm.samples import index_by_id, junk, generate_text, extract_words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def by_source(docs, labels):
    return classify_documents(docs, labels, col("source"), col("lang"))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(["a ", "a a a a ", "é#\n", "\n", "\r", " "]))))
def test_statistics_match_reference_counts(parts):
    texts = [*map("".join, parts), None]
    stats = count_statistics(pa.array(texts, pa.string())).to_pylist()
    assert [[row[name] for name in COUNT_COLUMNS] for row in stats] == list(
        map(plain_counts, texts)
    )


def test_isolation_forest_scores_unseen_values_as_anomalies():
    points = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.02, 500), np.zeros(500)]
    )
    forest = IsolationForest.grow(points, 100, 256, seed=0)
    inlier, mild_outlier, extreme_outlier = forest.scores(
        np.array([[0.5, 0], [0.5, 0.01], [0.5, 0.7]])
    )
    assert (
        inlier < mild_outlier < extreme_outlier
        and forest.scores(points).max() < extreme_outlier
    )


def test_rules_query_computes_counts_and_applies_thresholds(spark, small_tables):
    rows_by_id = index_by_id(queries.quality_rule_verdicts(spark, small_tables))
    for doc in samples.read_table_rows(small_tables, "documents"):
        row, counts = rows_by_id.pop(doc["doc_id"]), plain_counts(doc["text"])
        assert [row[name] for name in COUNT_COLUMNS] == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    assert not rows_by_id


@pytest.mark.parametrize(
    "judge, least_accuracy", [(judge_documents, 0.94), (by_source, 0.97)]
)
def test_accuracy_on_held_out_labels(spark, medium_tables, judge, least_accuracy):
    labels = queries.LABELS.read(spark, medium_tables)
    predictions = judge(
        queries.DOCUMENTS.read(spark, medium_tables), labels.filter("doc_id % 2 = 0")
    )
    held_out_labels = labels.filter("doc_id % 2 = 1").toDF("doc_id", "label")
    held_out = predictions.join(held_out_labels, "doc_id").collect()
    assert np.mean([row.kept == row.label for row in held_out]) >= least_accuracy
    assert np.mean([row.kept for row in held_out if not row.label]) <= 0.1


@pytest.mark.parametrize("judge", [judge_documents, by_source])
def test_classifies_every_edge_case_row(spark, judge):
    texts = [
        *(generate_text(n, 40 + 5 * n) for n in range(80)),
        *map(junk, range(24)),
        *samples.EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, generate_text(0, 100_000))]
    labels = [
        *((n, int(n < 80)) for n in range(0, 104, 2)),
        (0, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    docs = create_dataframe(spark, rows, samples.TEXTS_SCHEMA).selectExpr(
        "*", "NULL AS source", "'' AS lang"
    )
    docs = samples.with_clashing_columns(
        docs, "good", "kept", "n_words", "statistics", "host"
    )
    predictions = judge(
        docs, create_dataframe(spark, labels, samples.LABELS_SCHEMA)
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(row.kept is not None for row in predictions)
    accepted_ids = {row.doc_id for row in predictions if row.kept}
    assert accepted_ids >= {None, *range(80)} and not accepted_ids & set(range(80, 104))


@pytest.mark.parametrize("judge", [judge_documents, by_source])
@pytest.mark.parametrize("texts", [[], [generate_text(1, 50), junk(1)]])
def test_accepts_all_documents_without_labels(spark, judge, texts):
    docs = samples.with_clashing_columns(samples.corpus(spark, texts), "source", "lang")
    predictions = judge(docs, create_dataframe(spark, [], samples.LABELS_SCHEMA))
    assert [row.kept for row in predictions.collect()] == [True] * len(texts)


def test_classifies_identical_texts_by_site_and_shrinks_sparse_sites_to_prior(
    spark, as_if_large
):
    rng = random.Random(0)
    positive_rates = {
        f"good{n}.example/{path}": 0.95 for n in range(4) for path in "ab"
    }
    positive_rates |= {
        f"spam{n}.example/{path}": 0.05 for n in range(3) for path in "ab"
    }
    positive_rates |= {"good0.example/tags": 0.05}
    sites = [site for site in positive_rates for _ in range(40)]
    labels = [
        (n, int(rng.random() < positive_rates[sites[n]]))
        for n in range(0, len(sites), 2)
    ]
    sparse_site_doc_id = len(sites)
    new_path_doc_id = len(sites) + 2
    sites += ["tiny.example/a", "tiny.example/a", "spam0.example/new"]
    rows = [
        (n, generate_text(0, 30), f"https://{site}/{n}.html")
        for n, site in enumerate(sites)
    ]
    docs = create_dataframe(
        spark, [*rows, (-1, None, "not a url")], f"{samples.TEXTS_SCHEMA}, url string"
    )
    labels = create_dataframe(
        spark, [*labels, (sparse_site_doc_id, 0)], samples.LABELS_SCHEMA
    )

    predictions = index_by_id(
        classify_documents(docs, labels, url_host("url"), url_section("url"))
    )
    assert all(
        predictions[n].kept == (positive_rates[sites[n]] > 0.5)
        for n in range(1, sparse_site_doc_id, 2)
    )
    prior = predictions[-1].path_quality
    spam_row = predictions[sites.index("spam0.example/a") + 1]
    assert spam_row.path_quality < predictions[new_path_doc_id].path_quality < prior
    assert (
        spam_row.path_quality < predictions[sparse_site_doc_id + 1].path_quality < prior
    )
    assert predictions[sparse_site_doc_id].path_quality == pytest.approx(
        prior, abs=0.01
    )
