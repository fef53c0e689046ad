"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from clicktide.llm.hamming_search import nearest_codes, sign_code
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.minhash import ShingleSimilarity
from clicktide.llm.mixing import Source, Weights, plan_mixture
from clicktide.llm.near_duplicates import near_duplicates
from clicktide.llm.quality_classifier import classify_documents
from clicktide.llm.quality_rules import judge_documents
from clicktide.llm.repeated_passages import remove_repeats
from clicktide.llm.secret_scan import STRONG_PATTERNS, scan_secrets
from clicktide.llm.tokenization import Tokenizer
from clicktide.operators.sizing import repartition_if_few_files
from clicktide.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(DOCUMENTS.read(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% three-word shingle similarity, and keep one per group."""
    return near_duplicates(
        _read_documents(spark, data_dir), ShingleSimilarity(shingle_words=3, percent=85)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document with fixed quality rules and an isolation forest on text statistics."""
    scored = judge_documents(
        _read_documents(spark, data_dir), LABELS.read(spark, data_dir)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every document by its text and its site.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = _read_documents(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    return classify_documents(docs, labels, host=col("source"), path=col("lang"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares, and their most restrictive terms."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "terms"
    )


def rotating_weights(sources: Sequence[Source]) -> Weights:
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 1, 2, 3, 1, ..., and report how much of each document is sampled."""
    return plan_mixture(_read_documents(spark, data_dir), rotating_weights).report()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's credentials, with a digest of the matches that need no context."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.stop),
        )
        return array_join(spans, ",")

    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


NEAREST_SIGN_CODES_SQL = """
WITH codes AS (
    SELECT vec_id,
           array_to_string([IF(x > 0 AND NOT isnan(x), 1, 0) FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE len(embedding) > 0
), measured AS (
    SELECT query.vec_id AS query_id, item.vec_id AS neighbor_id,
           bit_count(xor(query.code, item.code)) AS distance
    FROM codes AS query, codes AS item
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank,
       neighbor_id, distance
FROM measured
QUALIFY rank <= 10
"""


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by sign-code Hamming distance."""
    codes = EMBEDDINGS.read(spark, data_dir).select(
        col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    return nearest_codes(codes.filter(col("id") % 20 == 0), codes, k=10)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes, and summarise what remains of each text."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, and check that they decode to the original text."""
    encoded = Tokenizer().tokenize(_read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")
