"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clicktide import storage
from clicktide.llm.corpus import deduplicate_by_id
from clicktide.llm.mixing import plan_mixture
from clicktide.llm.near_duplicates import near_duplicates
from clicktide.llm.quality_rules import judge_documents
from clicktide.llm.queries import DOCUMENTS, LABELS, rotating_weights
from clicktide.llm.secret_scan import redact_secrets
from clicktide.llm.tokenization import Tokenizer
from clicktide.operators.sizing import repartition_if_few_files
from clicktide.operators.skew import lookup_join


def _drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    rejected_ids = filter_results.filter("NOT kept").select("doc_id")
    return lookup_join(docs, rejected_ids, ["doc_id"], "left_anti")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by ID and drop documents that fail the quality rules, including null texts."""
    docs = deduplicate_by_id(docs)
    quality_results = judge_documents(
        repartition_if_few_files(docs), LABELS.read(spark, sf_dir)
    )
    return _drop_rejected(docs, quality_results)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster whose five-word shingles overlap by 80% or more.

    The input is first deduplicated by ID. Documents with no words are never clustered or dropped.
    """
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, near_duplicates(repartition_if_few_files(docs)))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_docs = repartition_if_few_files(docs).withColumn(
        "text", redact_secrets("text")
    )
    return redacted_docs.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to the corpus's total word count, using a document up to three times.

    Null counts as a separate source. Documents are deduplicated by ID, and those with no words
    are dropped.
    """
    return plan_mixture(repartition_if_few_files(docs), rotating_weights).documents(
        shard_column=None
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode back to its text; null for null text."""
    tokenized_docs = Tokenizer().tokenize(repartition_if_few_files(docs))
    return tokenized_docs.select(
        "doc_id", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = DOCUMENTS.read(spark, sf_dir)
    with storage.Stages("corpus") as stage_outputs:
        for stage in upstream_stages:
            previous_docs, docs = docs, stage_outputs.store(stage(spark, docs, sf_dir))
            stage_outputs.release(previous_docs)
        return storage.materialize(final_stage(spark, docs, sf_dir), "corpus")
