"""Text statistics for quality rules, and derived ratios used as model features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from clicktide.llm import arrays
from clicktide.llm.words import Tokens, split_lines, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_odd_marks": "ASCII punctuation other than full stops and commas",
    "n_capital_words": "words with letters, all of them capitals",
}


def with_statistics(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus the ``STATISTICS`` of each full ``text`` (all 0 for null text)."""
    stats_udf = arrays.make_text_udf(
        count_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
    stats_df = docs.select(*columns, stats_udf("text").alias("statistics"))
    return stats_df.select(*stats_df.columns[:-1], "statistics.*")


def normalised_ratios() -> list[Column]:
    """Return per-word and per-line ratios, mapped to [0, 1) so they share a common scale."""

    def bounded_ratio(count_col: str, base_col: str) -> Column:
        return col(count_col) / greatest(col(count_col) + col(base_col), lit(1))

    return [
        bounded_ratio("word_chars", "n_words"),
        bounded_ratio("n_symbols", "n_words"),
        bounded_ratio("n_dup_lines", "n_lines"),
        bounded_ratio("n_repeat_words", "n_words"),
        bounded_ratio("n_odd_marks", "n_words"),
        bounded_ratio("n_capital_words", "n_words"),
    ]


def count_statistics(texts: pa.Array) -> pa.Array:
    """Compute ``STATISTICS`` for each text, inspecting each distinct word only once."""
    words = split_words(texts)
    lines = split_lines(texts)
    vocab_bytes, vocab_offsets = arrays.flatten_bytes(words.vocabulary)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(word_values.take(words.ids), words.offsets)

    def count_characters(characters: set[str]) -> np.ndarray:
        byte_mask = np.isin(
            np.arange(256), [ord(character) for character in characters]
        )
        return sum_per_text(
            arrays.segment_sums(byte_mask.take(vocab_bytes), vocab_offsets)
        )

    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": count_characters(set(SYMBOLS)),
        "n_dup_lines": _count_duplicate_tokens(lines),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
        "n_lines": np.diff(lines.offsets),
        "n_odd_marks": count_characters(set(string.punctuation) - set(".,")),
        "n_capital_words": sum_per_text(np.asarray(pc.utf8_is_upper(words.vocabulary))),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _count_duplicate_tokens(tokens: Tokens) -> np.ndarray:
    """Count the tokens in each text that duplicate an earlier token."""
    sorted_keys = np.sort(
        arrays.parent_indices(tokens.offsets) * len(tokens.vocabulary) + tokens.ids
    )
    return arrays.segment_sums(~arrays.run_starts(sorted_keys), tokens.offsets)


def _count_words_in_repeated_ngrams(words: Tokens) -> np.ndarray:
    # Hash each word with its text index, so n-grams never match between texts or across boundaries.
    word_hashes = arrays.mix64(
        arrays.parent_indices(words.offsets) * len(words.vocabulary) + words.ids
    )
    ngram_hashes = arrays.window_hashes(word_hashes, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = pa.array(sorted_hashes[~arrays.run_starts(sorted_hashes)])
    starts = np.flatnonzero(np.asarray(pc.is_in(ngram_hashes, duplicate_hashes)))
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return arrays.segment_sums(is_covered, words.offsets)
