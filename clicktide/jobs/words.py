"""Word counts over text files and message topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)

from clicktide.analytics.words import explode_tokens
from clicktide.functions.text import utf8_text, words
from clicktide.functions.times import HOUR_MS, floor_to
from clicktide.operators.aggregates import sum_by, count_by, explode_ranges, top_k
from clicktide.sinks.folders import BatchFolder, empty_dataframe
from clicktide.sinks.tables import MergeTable, counter_table
from clicktide.sources.streams import file_stream, line_stream
from clicktide.sources.text_files import read_lines
from clicktide.sources.topics import MESSAGE_ID_COLS, record_stream
from clicktide.streaming.carry import update_counts
from clicktide.streaming.dedupe import deduplicate_messages
from clicktide.streaming.reports import UpdateScope, maintain_report
from clicktide.streaming.runs import Batch, StreamRun, for_each_batch

_UPDATES_PER_RUN = 10_000

# The sketch's error is at most 3.5 * tokens / slots, so 12 slots per potentially frequent word
# keep it below a quarter of the threshold.
_SLOTS_PER_FREQUENT_WORD = 12
_SKETCH_MERGERS = 256


def count_words(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in a folder of text files.

    Writes one ``(word, 1)`` per token to ``output/pairs`` and the sums to ``output/totals``.
    """
    pairs = explode_tokens(read_lines(spark, source)).withColumn(
        "occurrences", lit(1).cast("bigint")
    )
    pairs.write.parquet(f"{output}/pairs")
    reader = spark.read.schema(pairs.schema)
    sum_by(reader.parquet(f"{output}/pairs"), ["word"]).write.parquet(
        f"{output}/totals"
    )
    return reader.parquet(f"{output}/totals")


def running_word_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Append a word's running count each time it occurs in a stream of text files.

    Occurrences of a word are interchangeable, so only counts are shuffled: a count that rises
    from m to n in a batch is expanded into the updates m + 1 through n.
    """
    sink = BatchFolder(spark, run.output, "word string, running_count bigint")

    def process_batch(batch: Batch) -> None:
        counts = update_counts(batch, explode_tokens(batch.rows), ["word"])
        ranges = counts.withColumn("first", col("before") + 1)
        running_counts = explode_ranges(
            ranges, "first", "after", "running_count", _UPDATES_PER_RUN
        )
        sink.append(running_counts, batch.id)

    for_each_batch(line_stream(spark, run), run, process_batch)
    return sink.read()


def frequent_words(
    spark: SparkSession, run: StreamRun, one_in: int = 1_000, file_format: str = "text"
) -> DataFrame:
    """Maintain a table of words with a relative frequency of at least ``1 / one_in``.

    The state is a single frequent-items sketch. It never underestimates, so there are no false
    negatives. File formats other than text require a ``line_text`` column.
    """
    max_items_tracked = _SLOTS_PER_FREQUENT_WORD * one_in

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        # Group by a constant key so empty input yields no rows instead of an invalid sketch.
        return sketches.groupBy(lit(True)).agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total_tokens").alias("total_tokens"),
        )

    def build_sketch(lines: DataFrame) -> DataFrame:
        # Merge in two stages so that no single task receives every other task's sketch.
        partial_sketches = (
            explode_tokens(lines)
            .groupBy(spark_partition_id() % _SKETCH_MERGERS)
            .agg(
                expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias(
                    "sketch"
                ),
                count("*").alias("total_tokens"),
            )
        )
        return merge_sketches(partial_sketches).select("sketch", "total_tokens")

    def extract_frequent_words(sketch: DataFrame) -> DataFrame:
        tracked_items = inline(
            expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
        )
        estimates = sketch.select(
            tracked_items.alias("word", "estimate"), "total_tokens"
        )
        return estimates.filter(col("estimate") * one_in >= col("total_tokens"))

    stream = file_stream(spark, run, "line_text string", file_format)
    schema = build_sketch(empty_dataframe(spark, stream.schema)).schema
    sketch_table = MergeTable(spark, run.state_path("sketch"), schema, merge_sketches)
    return maintain_report(
        stream,
        run,
        sketch_table,
        lambda batch: build_sketch(batch.rows),
        extract_frequent_words,
        ["word"],
        UpdateScope(),
    )


def trending_words(
    spark: SparkSession, run: StreamRun, topic: str, places: int = 10
) -> DataFrame:
    """Maintain a table of the most frequent words per hour in a topic of text messages."""
    keys = ["hour_start", "word"]
    schema = "hour_start timestamp, word string, occurrences bigint"
    counts = counter_table(spark, run.state_path("counts"), schema, keys)

    def aggregate_batch(batch: Batch) -> DataFrame:
        tokens = deduplicate_messages(batch).select(
            timestamp_millis(floor_to(unix_millis("msg_time"), HOUR_MS)).alias(
                "hour_start"
            ),
            explode(words(utf8_text(col("msg_value")))).alias("word"),
        )
        return count_by(tokens, keys, "occurrences")

    def get_top_words(hourly_counts: DataFrame) -> DataFrame:
        ranked = top_k(
            hourly_counts, ["hour_start"], [desc("occurrences"), asc("word")], places
        )
        return ranked.select("hour_start", "place", "word", "occurrences")

    stream = (
        record_stream(spark, run, topic)
        .select(*MESSAGE_ID_COLS, "msg_value", "msg_time")
        .dropna()
    )
    update_scope = UpdateScope(["hour_start"])
    return maintain_report(
        stream,
        run,
        counts,
        aggregate_batch,
        get_top_words,
        ["hour_start", "place"],
        update_scope,
    )
