"""Word and line splitting. A word is a maximal run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from clicktide.llm.arrays import lengths_to_offsets, segment_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts; ``ids`` index a shared ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Tokens:
    return _encode_nonblank_tokens(pc.ascii_split_whitespace(texts.fill_null("")))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into lines, dropping blank ones."""
    return _encode_nonblank_tokens(pc.split_pattern(texts.fill_null(""), "\n"))


def _encode_nonblank_tokens(token_lists: pa.Array) -> Tokens:
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    keep_mask = is_nonblank[ids]
    return Tokens(
        ids[keep_mask].astype(np.intp),
        lengths_to_offsets(segment_sums(keep_mask, offsets)),
        encoded.dictionary,
    )
