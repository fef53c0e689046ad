"""Word counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    flatten,
    posexplode,
    size,
    transform,
)

from clicktide.functions.text import lines, tokens
from clicktide.operators.sizing import repartition_if_small


def explode_tokens(text_lines: DataFrame) -> DataFrame:
    """Explode ``line_text`` into one ``word`` row per token. Supports streaming input."""
    return text_lines.select(explode(tokens(col("line_text"))).alias("word"))


def words_by_language(documents: DataFrame) -> DataFrame:
    """Compute each word's occurrence count and document frequency per language.

    Each document's distinct words are prepended to its tokens, so one shuffle of partial
    aggregates yields both counts without shuffling by document.
    """
    all_tokens = flatten(transform(lines(col("text")), tokens))
    exploded_words = (
        repartition_if_small(documents.select("lang", "text"))
        .select("lang", all_tokens.alias("tokens"))
        .withColumn("vocabulary", array_distinct("tokens"))
        .withColumn("distinct_words", size("vocabulary"))
        .select(
            "lang",
            "distinct_words",
            posexplode(concat("vocabulary", "tokens")).alias("position", "word"),
        )
    )
    in_vocabulary = col("position") < col("distinct_words")
    return exploded_words.groupBy("lang", "word").agg(
        count_if(~in_vocabulary).alias("occurrences"),
        count_if(in_vocabulary).alias("doc_count"),
    )
