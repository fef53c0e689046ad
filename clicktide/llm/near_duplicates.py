"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each document is added to a posting list for each of its (coordinate, value) pairs. Two documents
are candidates if they share at least T lists. Such a pair must still share a list after each
document skips its T - 1 longest, so only that prefix of short lists is merged, and the skipped
lists are only probed to complete the count (Li, Lu and Lu,
"Efficient merging and filtering algorithms for approximate string searches", 2008).
With this prefix filter, boilerplate adds no merge cost and most documents have no lists to merge.

Duplicates share many lists, so lists with the same first document are grouped into a *bundle*,
and each document is shuffled per bundle rather than per list. Candidate pairs are never
materialised. Bundles are compared in bounded-size tiles, each returning a spanning forest of its
verified edges. A bundle too large for one tile is first compared in a ring of overlapping tiles,
which connects a large duplicate cluster at linear cost. Only documents outside the bundle's
largest component are then compared with all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clicktide import storage
from clicktide.llm import arrays
from clicktide.llm.components import connected_components
from clicktide.llm.corpus import prefilter_for_join, texts_by_id
from clicktide.llm.minhash import (
    SKETCH_SCHEMA,
    ShingleSimilarity,
    find_collisions,
    find_spanning_edges,
)
from clicktide.operators.skew import lookup_join

# Shingles per tile slot. Longer documents occupy multiple slots.
_SHINGLES_PER_SLOT = 2_048

_TILE_KEYS = ("bundle", "tile")
_MEMBER_COLUMNS = (*_TILE_KEYS, "doc_id", "component")
_CANDIDATES_SCHEMA = (
    "bundle bigint, tile bigint, doc_id bigint, component bigint, partners binary"
)


def near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_places: int = 1_024,
) -> DataFrame:
    """Cluster documents into connected components by text similarity.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ID in its component) and ``kept`` (whether it has that ID). Every edge is verified against the
    full shingle sets. Null, empty or blank texts have no shingles and never match. Null and
    duplicate IDs are handled as in ``corpus.deduplicate_by_id``, and other columns are ignored.
    ``tile_places`` limits how many documents a task compares at once without affecting the result.
    """
    texts = texts_by_id(docs)
    sketch_udf = arrays.make_text_udf(similarity.sketch, SKETCH_SCHEMA)
    with storage.Stages("near-duplicates") as stages:
        sketches = stages.store(
            texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        # Deduplicate identical shingle sets so that later stages process each set only once.
        unique_sketches = stages.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                first("signature").alias("signature"),
            )
        )
        prefixes = _build_prefixes(unique_sketches, similarity.least_collisions, stages)
        components = _PrefixListJoin(
            texts, prefixes, similarity, tile_places, stages
        ).components()
        clusters = stages.store(
            _with_components(unique_sketches, components)
            .filter("copies > 1 OR component <> doc_id")
            .select("digest", "component")
        )
        component_id = coalesce("component", "doc_id")
        result = lookup_join(sketches.drop("signature"), clusters, ["digest"]).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return storage.materialize(result, "near-duplicates")


def _slot_count() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_SLOT)


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _build_prefixes(
    sketches: DataFrame, min_collisions: int, stages: storage.Stages
) -> DataFrame:
    """Return documents that have posting lists to merge, stored shortest first in ``prefix``.

    Each list is keyed by a ``token`` with its coordinate in the high 32 bits and its value in the
    low 32 bits. Its ``bundle`` is its smallest document ID. Single-document lists are dropped.
    """
    token = expr("shiftleft(bigint(coordinate), 32) | (value & 4294967295)").alias(
        "token"
    )
    exploded = sketches.select(
        "doc_id", posexplode("signature").alias("coordinate", "value")
    )
    postings = exploded.select("doc_id", token)
    # Materialise so that adaptive query execution can split join partitions skewed by long lists.
    shared_tokens = stages.store(
        postings.groupBy("token")
        .agg(count("*").alias("length"), F.min("doc_id").alias("bundle"))
        .filter("length > 1")
    )
    prefix_length = size("lists") - (min_collisions - 1)
    prefixes = (
        postings.join(shared_tokens.hint("shuffle_hash"), "token")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("length", "token", "bundle")).alias("lists"))
        .filter(prefix_length > 0)
        .select(
            "doc_id", F.slice(sort_array("lists"), 1, prefix_length).alias("prefix")
        )
    )
    return stages.store(prefixes.join(sketches.drop("digest", "copies"), "doc_id"))


@dataclass(frozen=True)
class _PrefixListJoin:
    """Tiled similarity self-join over documents that share a prefix posting list."""

    texts: DataFrame
    prefixes: DataFrame
    similarity: ShingleSimilarity
    tile_places: int
    stages: storage.Stages

    def components(self) -> DataFrame:
        bundle = explode(array_distinct("prefix.bundle")).alias("bundle")
        members = self.prefixes.select("doc_id", _slot_count().alias("places"), bundle)
        sizes = (
            members.groupBy("bundle")
            .agg(F.sum("places").alias("load"))
            .filter("load > 1")
        )
        members = lookup_join(members, self.stages.store(sizes), ["bundle"], "inner")
        components = connected_components(
            self._links(self._ring_tiles(members)), self.stages
        )

        large_bundle_members = members.filter(col("load") > self.tile_places)
        if large_bundle_members.isEmpty():
            return components
        labelled = self.stages.store(_with_components(large_bundle_members, components))
        edges = self._links(self._stray_tiles(labelled))
        if edges.isEmpty():
            return components
        return connected_components(components.union(edges), self.stages)

    def _blocks(self, n_slots: Column) -> Column:
        """Return the number of half-tile blocks needed to hold ``n_slots`` slots."""
        return ceil(2 * n_slots / self.tile_places)

    def _ring_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles: one per small bundle, or one per pair of adjacent blocks in a large one."""
        n_slots = col("load")
        n_blocks = when(n_slots > self.tile_places, self._blocks(n_slots)).otherwise(1)
        block = pmod(xxhash64("bundle", "doc_id"), n_blocks)
        tile = explode(array_distinct(array(block, (block + 1) % n_blocks)))
        return members.select("*", col("doc_id").alias("component"), tile.alias("tile"))

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles that pair each bundle's outliers with all its other members.

        Outliers are the documents outside the bundle's core (its largest component).
        """
        cores = self.stages.store(
            members.groupBy("bundle", "component")
            .agg(F.sum("places").alias("places"))
            .groupBy("bundle")
            .agg(
                F.max(struct("places", "component"))["component"].alias("core"),
                self._blocks(F.max("places")).alias("core_blocks"),
                self._blocks(F.sum("places") - F.max("places")).alias("stray_blocks"),
            )
            .filter("stray_blocks > 0")
        )
        # Core block IDs are offset past the outlier blocks. A tile ID encodes its two block IDs.
        offset = col("stray_blocks")
        n_blocks = col("stray_blocks") + col("core_blocks")
        in_core = col("component") == col("core")
        key = xxhash64("doc_id")
        block = when(in_core, offset + pmod(key, "core_blocks")).otherwise(
            pmod(key, offset)
        )
        other_blocks = sequence(lit(0), when(in_core, offset).otherwise(n_blocks) - 1)
        return (
            lookup_join(members, cores, ["bundle"], "inner")
            .select("*", block.alias("own"), explode(other_blocks).alias("other"))
            .filter("own <> other")
            .withColumn(
                "tile", F.least("own", "other") * n_blocks + greatest("own", "other")
            )
        )

    def _links(self, tile_assignments: DataFrame) -> DataFrame:
        """Find each tile's candidates by collision count, verify their texts and return edges."""
        coordinates = transform(
            "prefix.token", lambda token: shiftright(token, 32).cast("int")
        )
        signatures = self.prefixes.select(
            "doc_id",
            "signature",
            coordinates.alias("coordinates"),
            col("prefix.bundle").alias("bundles"),
        )
        members = tile_assignments.select(*_MEMBER_COLUMNS).join(signatures, "doc_id")
        count_fn = partial(_count_collisions, least=self.similarity.least_collisions)
        candidates = self.stages.store(
            _partition_by_tile(members).mapInArrow(count_fn, _CANDIDATES_SCHEMA)
        )
        texts = prefilter_for_join(self.texts, candidates)
        with_texts = _partition_by_tile(
            texts.join(candidates.hint("shuffle_hash"), "doc_id")
        )
        verify_fn = partial(_verify_candidates, similarity=self.similarity)
        return self.stages.store(with_texts.mapInArrow(verify_fn, "a bigint, b bigint"))


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "doc_id")


def _count_collisions(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Return documents with a match in their tile, each with a bitmap of later matching rows."""

    def find_candidates(tile: pa.RecordBatch) -> list[np.ndarray]:
        signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
        coordinates, offsets = arrays.flatten_values(tile["coordinates"])
        is_owned = tile["bundles"].flatten().to_numpy() == tile["bundle"][0].as_py()
        prefixes = (
            (coordinates[start:end], is_owned[start:end])
            for start, end in pairwise(offsets)
        )
        matches = find_collisions(
            signatures, prefixes, tile["component"].to_numpy(), least
        )
        has_match = matches.any(axis=0) | matches.any(axis=1)
        bitmaps = np.packbits(matches[has_match][:, has_match], axis=1)
        bitmap_bytes = np.array([row.tobytes() for row in bitmaps], object)
        return [
            *(tile[name].to_numpy()[has_match] for name in _MEMBER_COLUMNS),
            bitmap_bytes,
        ]

    tiles = arrays.iter_sorted_groups(batches, *_TILE_KEYS)
    return arrays.coalesce_batches(
        map(find_candidates, tiles), [*_MEMBER_COLUMNS, "partners"]
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[pa.RecordBatch]:
    def find_edges(tile: pa.RecordBatch) -> np.ndarray:
        bitmaps = arrays.flatten_bytes(tile["partners"])[0].reshape(len(tile), -1)
        matches = np.unpackbits(bitmaps, axis=1, count=len(tile)).view(bool)
        sets = list(similarity.shingle_sets(tile["text"]))
        return find_spanning_edges(
            sets, matches, tile["component"].to_numpy(), similarity.percent
        )

    return arrays.coalesce_batches(
        map(find_edges, arrays.iter_sorted_groups(batches, *_TILE_KEYS)), ["a", "b"]
    )
