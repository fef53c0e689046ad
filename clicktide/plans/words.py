"""Word counts over text files, documents and a topic of text messages."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import storage
from clicktide.analytics.words import words_by_language
from clicktide.jobs import words as jobs
from clicktide.plans import sql_parts as sql
from clicktide.sources.replay import replay, text_folder
from clicktide.sources.tables import DOCUMENTS, TEXT_LINES, TOPIC_RECORDS

_TOKENS = f"(SELECT unnest({sql.tokens('line_text')}) AS word FROM text_lines)"

BATCH_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS occurrences FROM {_TOKENS} GROUP BY word"
)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the text files with a single batch job."""
    with text_folder(spark, data_dir, TEXT_LINES) as source_dir:
        return jobs.count_words(
            spark, source_dir, storage.create_temp_folder(spark, "words")
        )


STREAM_WORD_COUNT_SQL = f"""
SELECT word, row_number() OVER (PARTITION BY word) AS running_count FROM {_TOKENS}
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text files and emit a word's running count on each occurrence."""
    return replay(
        spark,
        data_dir,
        jobs.running_word_counts,
        TEXT_LINES,
        deliveries=2,
        as_text_files=True,
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of all tokens using a bounded-size sketch."""
    return replay(
        spark, data_dir, jobs.frequent_words, TEXT_LINES, file_format="parquet"
    )


DOCUMENT_WORD_COUNT_SQL = f"""
WITH cut AS (SELECT doc_id, lang, string_split(text, chr(10)) AS pieces FROM documents),
pieces AS (
    SELECT doc_id, lang, unnest(CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END) AS piece
    FROM cut),
lines AS (SELECT doc_id, lang, regexp_replace(piece, '\\r$', '') AS line FROM pieces)
SELECT lang, word, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, lang, unnest({sql.tokens("line")}) AS word FROM lines)
GROUP BY lang, word
"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct documents per language and word."""
    return words_by_language(DOCUMENTS.read(spark, data_dir))


TRENDING_TOPIC_WORDS_SQL = f"""
WITH uses AS (
    SELECT make_timestamp({sql.floor_to_interval("epoch_us(msg_time)", 3_600_000_000)}) AS hour_start,
        unnest(string_split({sql.decode_utf8("msg_value")}, ' ')) AS word
    FROM {sql.MESSAGES} WHERE topic = 'quickstart-events' AND msg_time IS NOT NULL),
counts AS (SELECT hour_start, word, count(*) AS occurrences FROM uses WHERE word <> '' GROUP BY ALL)
SELECT hour_start,
    CAST(row_number() OVER (PARTITION BY hour_start ORDER BY occurrences DESC, word) AS INT)
        AS place,
    word, occurrences
FROM counts QUALIFY place <= 10
"""


def trending_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words per hour in the ``quickstart-events`` topic."""
    return replay(
        spark, data_dir, jobs.trending_words, TOPIC_RECORDS, topic="quickstart-events"
    )
