"""Exact nearest neighbor search over binary codes using incremental multi-index hashing.

A code is split into m segments, each with its own table. Step t of a search probes table
t mod m for all values that differ from the query's segment in exactly t div m bits. After step t,
every code within distance t has been seen, by the pigeonhole principle. A query can therefore stop
once its k-th verified distance is at most t (Norouzi, Punjani and Fleet, 2012).

Codes are partitioned into shards and queries into blocks, both of bounded size. A task indexes
one shard for one block. Shards are searched in waves of increasing size, and each query uses its
current k-th best result as a bound in the next wave. This reduces the search radius, and a query
gets a few times k candidates per wave rather than k per shard.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    isnotnull,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    struct,
    transform,
    unhex,
    when,
)

from clicktide import storage
from clicktide.llm import arrays

_SEGMENT_BITS = 16
_CHUNK_SIZE = 1 << 19
# Each wave multiplies the total number of shards searched by this factor.
_WAVE_GROWTH = 4

_RESULT_COLUMNS = ["query_id", "neighbor_id", "distance"]


def sign_code(vector: Column | str) -> Column:
    """Pack a vector into bytes, one bit per coordinate, set if positive. Null stays null."""
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    digits = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(digits, ""))


def nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    shard_rows: int = 1_000_000,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find each query's ``k`` nearest items by Hamming distance; ties go to the smaller id.

    Both inputs have an integer ``id`` and a binary ``code``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``distance``. Only codes of equal length
    are compared, and a query that is also an item matches itself. Rows with a null id or a null
    or empty code are dropped; for duplicate ids, the smallest code is kept.
    ``shard_rows`` and ``block_rows`` bound task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with storage.Stages("nearest-codes") as stages:
        queries = stages.store(_get_valid_codes(queries))
        # Only the first k items per code can be in a top k. Spark applies this before the shuffle.
        rank_in_code = row_number().over(Window.partitionBy("code").orderBy("id"))
        items = (
            _get_valid_codes(items)
            .withColumn("place", rank_in_code)
            .filter(col("place") <= k)
        )
        items = stages.store(items.drop("place"))

        num_shards = max(math.ceil(items.count() / shard_rows), 1)
        min_blocks = math.ceil(queries.count() / block_rows)
        parallelism = items.sparkSession.sparkContext.defaultParallelism
        top_k = items.sparkSession.range(0).select(
            *(col("id").alias(name) for name in _RESULT_COLUMNS)
        )
        for wave in _waves(num_shards):
            num_blocks = max(min_blocks, math.ceil(parallelism / len(wave)))
            wave_queries = _assign_hash_partition(
                _with_kth_neighbor(queries, top_k, k), "block", num_blocks
            )
            wave_items = _assign_hash_partition(items, "shard", num_shards).filter(
                col("shard").between(wave[0], wave[-1])
            )
            replicated = _replicate_to_partitions(
                wave_queries, "shard", wave
            ), _replicate_to_partitions(wave_items, "block", range(num_blocks))
            candidates = _search_tiles(*replicated, k)
            ranked = _top_k_neighbors(
                top_k.select(*_RESULT_COLUMNS).union(candidates), k
            )
            if wave.stop < num_shards:
                previous_top_k, top_k = top_k, stages.store(ranked)
                stages.release(previous_top_k)
        return storage.materialize(ranked, "nearest-codes")


def _get_valid_codes(df: DataFrame) -> DataFrame:
    valid_df = df.filter(isnotnull("id") & (length("code") > 0))
    return valid_df.groupBy(col("id").cast("bigint").alias("id")).agg(
        F.min("code").alias("code")
    )


def _waves(num_shards: int) -> Iterator[range]:
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH, num_shards))


def _assign_hash_partition(
    df: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    return df.withColumn(partition_col, pmod(F.hash("id"), lit(num_partitions)))


def _replicate_to_partitions(
    df: DataFrame, partition_col: str, partitions: range
) -> DataFrame:
    return df.withColumn(
        partition_col, explode(sequence(lit(partitions[0]), lit(partitions[-1])))
    )


def _with_kth_neighbor(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add each query's k-th best ``distance`` and ``neighbor_id``; null if it has fewer than k."""
    farthest = F.max(struct("distance", "neighbor_id")).alias("last")
    bounds = top_k.groupBy(col("query_id").alias("id")).agg(
        farthest, F.count("*").alias("places")
    )
    return queries.join(
        bounds.filter(col("places") == k).select("id", "last.*"), "id", "left"
    )


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    )
    return ranked.filter(col("rank") <= k)


def _search_tiles(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    blocks, shards = (
        df.withColumn("width", length("code")).groupBy("width", "shard", "block")
        for df in (queries, items)
    )
    return blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        "query_id bigint, neighbor_id bigint, distance bigint",
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.table([np.empty(0, np.int64)] * 3, _RESULT_COLUMNS)
    shard = shard.sort_by("id")
    index = MultiIndex(_split_into_segments(shard["code"]))
    item_ids = shard["id"].to_numpy()
    upper_bounds = (
        block["distance"].fill_null(index.bits + 1).to_numpy(),
        np.searchsorted(item_ids, block["neighbor_id"].fill_null(0).to_numpy()),
    )
    query_indices, positions, distances = index.nearest(
        _split_into_segments(block["code"]), k, upper_bounds
    )
    return pa.table(
        [block["id"].take(query_indices), item_ids[positions], distances],
        _RESULT_COLUMNS,
    )


def _split_into_segments(codes: pa.ChunkedArray) -> np.ndarray:
    """Split equal-length codes into 16-bit segments: one row per segment, one column per code."""
    octets = arrays.flatten_bytes(codes.combine_chunks())[0].reshape(len(codes), -1)
    padded = np.ascontiguousarray(np.pad(octets, [(0, 0), (0, octets.shape[1] % 2)]))
    return np.ascontiguousarray(padded.view(np.uint16).T)


class MultiIndex:
    """One lookup table per segment: code positions sorted by segment value, with bucket offsets."""

    def __init__(self, segments: np.ndarray):
        self.segments = segments
        self.size = segments.shape[1]
        self.bits = len(segments) * _SEGMENT_BITS
        self.members = np.argsort(segments, axis=1, kind="stable")
        count = partial(np.bincount, minlength=1 << _SEGMENT_BITS)
        self.bucket_sizes = np.apply_along_axis(count, 1, segments)
        self.bucket_starts = np.cumsum(self.bucket_sizes, axis=1) - self.bucket_sizes

    def nearest(
        self, queries: np.ndarray, k: int, upper_bounds: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, position and distance of up to ``k`` nearest codes per query.

        Ties go to the lower position. Results must be below the query's (distance, position) bound.
        """
        num_tables = len(self.segments)
        masks = np.arange(1 << _SEGMENT_BITS)
        # Encode each result as distance * size + position, so one comparison also breaks ties.
        limits = (upper_bounds[0] * self.size + upper_bounds[1])[:, None]
        top_k = np.repeat(limits, min(k, self.size), axis=1)
        pending, step = np.arange(len(top_k)), 0
        while len(pending):
            radius, table = divmod(step, num_tables)
            flips = masks[np.bitwise_count(masks) == radius]
            for chunk in np.array_split(
                pending, math.ceil(len(pending) * len(flips) / _CHUNK_SIZE)
            ):
                buckets = (queries[table, chunk, None] ^ flips).ravel()
                probes = np.flatnonzero(self.bucket_sizes[table][buckets])
                self._verify(
                    queries, top_k, table, chunk[probes // len(flips)], buckets[probes]
                )
            pending = pending[top_k[pending, -1] // self.size > step]
            step += 1
        distances, positions = np.divmod(top_k[top_k < limits], self.size)
        return np.nonzero(top_k < limits)[0], positions, distances

    def _verify(
        self,
        queries: np.ndarray,
        top_k: np.ndarray,
        table: int,
        query_indices: np.ndarray,
        buckets: np.ndarray,
    ) -> None:
        """Compute each query's distance to the codes in its bucket; update ``top_k`` in place."""
        starts = self.bucket_starts[table][buckets]
        sizes = self.bucket_sizes[table][buckets]
        for probes in arrays.bounded_slices(sizes, _CHUNK_SIZE):
            positions = self.members[table][
                arrays.concat_ranges(starts[probes], sizes[probes])
            ]
            query_rows = np.repeat(query_indices[probes], sizes[probes])
            distances = np.zeros(len(positions), np.int64)
            for query_segment, item_segment in zip(queries, self.segments):
                distances += np.bitwise_count(
                    query_segment[query_rows] ^ item_segment[positions]
                )
            results = distances * self.size + positions
            is_better = results < top_k[query_rows, -1]
            _merge_top_k(top_k, query_rows[is_better], results[is_better])


def _merge_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, results: np.ndarray
) -> None:
    """Merge results into the sorted ``top_k`` rows, skipping duplicates found via another table."""
    affected = arrays.sorted_distinct(query_indices)
    k = top_k.shape[1]
    stride = int(top_k[affected].max(initial=0)) + 1
    existing = (affected[:, None] * stride + top_k[affected]).ravel()
    new = query_indices * stride + results
    merged = np.sort(
        np.append(existing, new[existing[np.searchsorted(existing, new)] != new])
    )
    top_k[affected] = (
        merged[np.searchsorted(merged, affected * stride)[:, None] + np.arange(k)]
        % stride
    )
