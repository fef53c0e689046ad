"""Deduplication across batches, with no limit on how late a duplicate can arrive.

Streaming ``dropDuplicates`` would keep every key in the state store indefinitely and shuffle all
duplicates of a row to one task. Here duplicates are reduced map-side first, and keys from
previous batches are stored in Parquet, where file statistics let scans skip most of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clicktide.operators.sizing import near, bloom_filter_by_keys
from clicktide.operators.skew import anti_join
from clicktide.sources.topics import MESSAGE_ID_COLS
from clicktide.streaming.history import TieredHistory
from clicktide.streaming.runs import Batch

_OFFSETS_PER_RANGE = 1 << 20


def deduplicate_across_batches(
    batch: Batch,
    df: DataFrame,
    keys: Sequence[str],
    range_width: int | None = None,
    name: str = "seen",
) -> DataFrame:
    """Return rows whose key is in no previous batch, and save their keys as state under ``name``.

    If the last key column is numeric and roughly increasing, such as a timestamp or offset,
    pass ``range_width`` to prune the history scan using ranges of that width.
    """
    history = TieredHistory(batch, name, df.select(*keys).schema, order=keys[-1])
    df = batch.cache(df)
    if batch.id > 0:
        seen_keys = (
            near(history.earlier(), df, keys[-1], range_width)
            if range_width
            else history.earlier()
        )
        df = batch.cache(anti_join(df, bloom_filter_by_keys(seen_keys, df, keys), keys))
    history.add(df.select(*keys))
    return df


def deduplicate_messages(batch: Batch) -> DataFrame:
    """Return the batch's records with redelivered messages removed."""
    return deduplicate_across_batches(
        batch, batch.rows.distinct(), MESSAGE_ID_COLS, _OFFSETS_PER_RANGE
    )
