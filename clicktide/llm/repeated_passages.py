"""Exact substring deduplication, using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum length that counts as a repeat. Suffix arrays find equal
windows only within a shard, so the corpus is sharded by content:

1. A window's *anchor* (minimizer) is the smallest hash of its shorter substrings, and consecutive
   windows with the same anchor form a *piece*. Equal windows have equal anchors, so a piece whose
   anchor occurs once cannot repeat. This filters out most of the corpus while shuffling only hashes.
2. At most two copies of each piece are searched, which is enough to detect a repeat.
3. All pieces with the same anchor are routed to the shard of its first occurrence. A copied
   passage is thus co-located with its original, and its pieces are shuffled as one excerpt.
4. A *hot* anchor has more distinct pieces than fit in a shard, which indicates boilerplate in many
   contexts. Its excerpts are reprocessed with longer anchors, up to the full window length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clicktide import storage
from clicktide.llm import arrays
from clicktide.llm.corpus import prefilter_for_join, texts_by_id
from clicktide.llm.suffix_array import repeated_starts

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_HASH_CHUNK_SIZE = 1 << 15

# A passage holds the ``bytes`` starting at offset ``base`` in its document. Windows are identified
# by the range [start, stop) of their start offsets in the document.
_PASSAGE_KEYS = ["doc_id", "base"]
_PIECES_SCHEMA = "doc_id bigint, base bigint, start bigint, stop bigint, anchor bigint, digest bigint"
_WINDOWS_SCHEMA = "doc_id bigint, start bigint, stop bigint"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones and those in the same document; matches
    never cross documents. Returns one row per document: ``doc_id``, ``n_bytes``, ``removed`` (the
    maximal spans, as ``start`` and ``stop`` in UTF-8 bytes) and ``kept`` (the remaining bytes; a
    span may split a character). A null text is treated as empty. Null and duplicate ids are handled
    as in ``corpus.deduplicate_by_id``, and other columns are ignored. ``shard_bytes`` is the input
    size of each suffix array, and does not affect the result.
    """
    if not 1 <= min_bytes <= shard_bytes // 4:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of shard_bytes"
        )
    content = coalesce(col("text").cast("binary"), lit(b""))
    passages = texts_by_id(docs).select("doc_id", content.alias("bytes"))
    with storage.Stages("repeats") as stages:
        anchor_widths = [max(min_bytes // 4, 1), min_bytes - min_bytes // 16, min_bytes]
        windows = _RepeatedWindowSearch(
            min_bytes, shard_bytes, stages
        ).repeated_windows(
            passages.withColumn("base", lit(0).cast("bigint")), anchor_widths
        )
        repeated_spans = _merge_ranges(
            windows.withColumn("stop", col("stop") + min_bytes - 1)
        )
        sorted_spans = sort_array(collect_list(struct("start", "stop")))
        removals = storage.materialize(
            repeated_spans.groupBy("doc_id").agg(sorted_spans.alias("removed"))
        )
    return (
        passages.join(removals.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("n_bytes", octet_length("bytes").cast("bigint"))
        .select("doc_id", "n_bytes", "removed", _remaining_bytes().alias("kept"))
    )


def _remaining_bytes() -> Column:
    # Spark concatenates only strings in linear time; the casts neither validate nor change the bytes.
    parts = zip_with(
        array_prepend("removed.stop", lit(0).cast("bigint")),
        array_append("removed.start", col("n_bytes")),
        lambda start, stop: substring("bytes", start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _merge_ranges(ranges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge adjacent or overlapping ranges per document and ``keys``, in a single shuffle."""
    window_spec = Window.partitionBy("doc_id", *keys).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.repartition("doc_id")
        .withColumn("after_gap", col("start") > previous_max_stop)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", *keys, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """Finds repeated windows. Both sides of each join are materialised so Spark can split skewed keys."""

    min_bytes: int
    shard_bytes: int
    stages: storage.Stages

    def repeated_windows(
        self, passages: DataFrame, anchor_widths: Sequence[int]
    ) -> DataFrame:
        anchor_width, *remaining_widths = anchor_widths
        pieces = self._pieces_with_shared_anchors(passages, anchor_width)
        location = struct(*_PASSAGE_KEYS, "start", "stop")
        distinct_pieces = self.stages.store(
            pieces.groupBy("anchor", "digest").agg(
                count("*").alias("copies"),
                F.min(location).alias("first"),
                F.max(location).alias("last"),
            )
        )
        extra_copies = (
            pieces.join(distinct_pieces.filter("copies > 2"), ["anchor", "digest"])
            .filter((location != col("first")) & (location != col("last")))
            .select("doc_id", "start", "stop")
        )
        excerpts = self._excerpts(passages, self._routed(distinct_pieces, anchor_width))
        search = partial(
            _search_shards, min_bytes=self.min_bytes, shard_bytes=self.shard_bytes
        )
        sharded = excerpts.filter(isnotnull("route")).repartition("route")
        repeats = sharded.sortWithinPartitions("route").mapInArrow(
            search, _WINDOWS_SCHEMA
        )
        repeats = self.stages.store(repeats).union(extra_copies)

        unrouted = excerpts.filter(isnull("route")).drop("route")
        return (
            repeats
            if unrouted.isEmpty()
            else repeats.union(self.repeated_windows(unrouted, remaining_widths))
        )

    def _pieces_with_shared_anchors(
        self, passages: DataFrame, anchor_width: int
    ) -> DataFrame:
        split_passages = partial(
            _split_into_pieces, min_bytes=self.min_bytes, anchor_width=anchor_width
        )
        pieces = self.stages.store(passages.mapInArrow(split_passages, _PIECES_SCHEMA))
        shared_anchors = self.stages.store(
            pieces.groupBy("anchor").count().filter("count > 1")
        )
        candidates = self.stages.store(
            pieces.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        )
        self.stages.release(pieces, shared_anchors)
        return candidates

    def _routed(self, distinct_pieces: DataFrame, anchor_width: int) -> DataFrame:
        """Return up to two copies of each piece with the partition key ``route``, null for hot anchors.

        A route covers a byte range of the document where its anchors first occur. The more pieces
        they have, the narrower the range, so that a route holds at most about one shard of data.
        """
        pieces_per_shard = self.shard_bytes // (2 * self.min_bytes)
        anchor_spacing = (self.min_bytes - anchor_width) // 2 + 1
        n_pieces = F.sum(least("copies", lit(2)))
        first_location = F.min("first")
        size_class = F.pow(16, ceil(log(16.0, n_pieces)))
        offset_bucket = floor(
            first_location["start"] * size_class / (pieces_per_shard * anchor_spacing)
        )
        is_routable = (n_pieces <= pieces_per_shard) | lit(
            anchor_width == self.min_bytes
        )
        route = when(
            is_routable, xxhash64(first_location["doc_id"], size_class, offset_bucket)
        )
        routes = self.stages.store(
            distinct_pieces.groupBy("anchor").agg(route.alias("route"))
        )
        copies = inline(array_distinct(array("first", "last")))
        return distinct_pieces.join(routes, "anchor").select("route", copies)

    def _excerpts(self, passages: DataFrame, routed_pieces: DataFrame) -> DataFrame:
        """Extract the bytes covered by the routed windows, as passages with a ``route``."""
        spans = self.stages.store(
            _merge_ranges(routed_pieces, ["base", "route"])
            .groupBy(*_PASSAGE_KEYS)
            .agg(collect_list(struct("route", "start", "stop")).alias("cuts"))
        )

        def extract_excerpt(span: Column) -> Column:
            length = span["stop"] - span["start"] + self.min_bytes - 1
            content = substring("bytes", span["start"] - col("base") + 1, length)
            return struct(span["route"], span["start"], content)

        joined = prefilter_for_join(passages, spans).join(
            spans.hint("shuffle_hash"), _PASSAGE_KEYS
        )
        excerpts = joined.select("doc_id", inline(transform("cuts", extract_excerpt)))
        return self.stages.store(excerpts.toDF("doc_id", "route", "base", "bytes"))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    def split_batch(passages: pa.RecordBatch) -> list[np.ndarray]:
        data, offsets = arrays.flatten_bytes(passages["bytes"])
        change_points, anchors = _find_anchor_changes(data, min_bytes, anchor_width)
        # The passages were hashed as one buffer; split at their boundaries and drop windows that span them.
        starts = arrays.sorted_distinct(np.append(change_points, offsets[:-1]))
        row_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[row_indices + 1] - min_bytes + 1
        )
        starts, stops, row_indices = (
            column[starts < stops] for column in (starts, stops, row_indices)
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        is_split = _prune_periodic_splits(starts, anchors, row_indices, min_bytes)
        starts, anchors, row_indices = (
            starts[is_split],
            anchors[is_split],
            row_indices[is_split],
        )
        stops = stops[np.roll(is_split, -1)]

        view = memoryview(data)
        spans = zip(starts.tolist(), (stops + min_bytes - 1).tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in spans],
            np.uint64,
        )
        doc_ids, bases = (
            passages[name].to_numpy()[row_indices] for name in _PASSAGE_KEYS
        )
        shift = bases - offsets[row_indices]
        hashes = anchors.view(np.int64), digests.view(np.int64)
        return [doc_ids, bases, starts + shift, stops + shift, *hashes]

    slices = (
        batch[rows] for batch in batches for rows in arrays.text_slices(batch["bytes"])
    )
    return arrays.coalesce_batches(
        map(split_batch, slices), [*_PASSAGE_KEYS, "start", "stop", "anchor", "digest"]
    )


def _prune_periodic_splits(
    starts: np.ndarray, anchors: np.ndarray, row_indices: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Mask out redundant splits in periodic text, where one anchor starts a piece every few bytes.

    The first two pieces of such a run stay separate, so their anchor is still detected as shared.
    """
    is_run_start = arrays.run_starts(anchors) | arrays.run_starts(row_indices)
    return (
        is_run_start | np.roll(is_run_start, 1) | arrays.run_starts(starts // min_bytes)
    )


def _find_anchor_changes(
    data: np.ndarray, window_width: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimum-hash substring changes, and its hash at each."""
    byte_hashes = arrays.mix64(np.arange(256))
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - window_width + 1, _HASH_CHUNK_SIZE):
        # Chunks fit in the CPU cache, and each ends with the next chunk's first window.
        chunk = byte_hashes.take(
            data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + window_width]
        )
        hashes = arrays.window_hashes(chunk, anchor_width)
        minima = arrays.window_minima(hashes, window_width - anchor_width + 1)
        anchor_changed = (minima[1:] != minima[:-1]) | (
            hashes[: len(minima) - 1] == minima[:-1]
        )
        change_indices = np.flatnonzero(np.append(chunk_start == 0, anchor_changed))
        change_points.append(chunk_start + change_indices)
        anchors.append(minima[change_indices])
    return np.concatenate(change_points), np.concatenate(anchors)


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole routes into shards, and search the shards sequentially."""
    routes, buffered_bytes = [], 0
    for route in arrays.iter_sorted_groups(batches, "route"):
        if routes and buffered_bytes + route["bytes"].total_values_length > shard_bytes:
            yield _find_repeats_in_shard(pa.concat_batches(routes), min_bytes)
            routes, buffered_bytes = [], 0
        routes.append(route)
        buffered_bytes += route["bytes"].total_values_length
    if routes:
        yield _find_repeats_in_shard(pa.concat_batches(routes), min_bytes)


def _find_repeats_in_shard(excerpts: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(excerpts["bytes"])
    data = np.insert(data, offsets[1:], ord(_SEPARATOR))
    offsets = offsets + np.arange(len(offsets))
    is_repeated = repeated_starts(data, min_bytes)
    separator_windows = arrays.concat_ranges(
        offsets[1:] - min_bytes, np.full(len(excerpts), min_bytes)
    )
    is_repeated[separator_windows] = False

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = excerpts["base"].to_numpy()[row_indices] - offsets[row_indices]
    columns = [excerpts["doc_id"].take(row_indices), starts + shift, stops + shift]
    return pa.record_batch(columns, ["doc_id", "start", "stop"])
