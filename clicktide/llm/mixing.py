"""Mix sources to target weights and distribute the result across representative shards.

Each source's documents are put in a seeded random order, which is repeated for as many passes
as its target requires and split into equal-length blocks. This gives each source an exact block
quota. A binary tree over the output shards then splits the quotas: at each node, a multivariate
hypergeometric draw determines how many blocks of each source go to the left subtree. Shards get
disjoint blocks with the same distribution as a global shuffle, and only need a local shuffle.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clicktide import storage
from clicktide.llm.corpus import deduplicate_by_id
from clicktide.llm.words import word_count
from clicktide.operators.python_rows import transform_rows
from clicktide.operators.skew import key_hash, lookup_join
from clicktide.operators.timeline import Timeline, total
from clicktide.session import get_max_chunks
from clicktide.sources.literals import create_dataframe

Source = str | None
Weights = Mapping[Source, float]

# Capped because sources are named and weighted individually, and per-source tables are broadcast.
MAX_SOURCES = 100_000


def allocate_source_budgets(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_passes: int
) -> dict[Source, Fraction]:
    """Split a budget by weight, capping sources at ``max_passes`` and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        limit = Fraction(max_passes * sizes[source])
        targets[source] = min(budget_left * shares[source] / weight_left, limit)
        budget_left = budget_left - targets[source]
        weight_left = weight_left - shares[source]
    return targets


@dataclass(frozen=True)
class ShardAllocationTree:
    """Allocates per-source block ``quotas`` to shards whose sizes differ by at most one block.

    Each tree node has its own seed, so every shard's allocation can be computed independently.
    """

    quotas: tuple[int, ...]
    shards: int
    seed: int

    def __post_init__(self):
        if sum(self.quotas) >= 10**9:
            raise ValueError(
                "hypergeometric draws need fewer than 10^9 blocks; use larger ones"
            )

    def slots(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's starting slot and slot count for each source."""
        counts = np.array(self.quotas)
        starts = np.zeros(len(self.quotas), np.int64)
        n_blocks = sum(self.quotas)
        low = 0
        high = self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = (
                n_blocks * middle // self.shards - n_blocks * low // self.shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                counts = counts - left_counts
                starts = starts + left_counts
                low = middle
        return starts, counts

    def deal(self, shards: Iterator[tuple[int]]) -> Iterator[tuple[int, int, int]]:
        """Yield (source number, block, shard) for each block assigned to the given shards."""
        rng = np.random.default_rng(self.seed)
        permutations = [_affine_permutation(quota, rng) for quota in self.quotas]
        for (shard,) in shards:
            starts, counts = self.slots(shard)
            for source in np.flatnonzero(counts).tolist():
                for slot in range(starts[source], starts[source] + counts[source]):
                    yield source, permutations[source](slot), shard


def _affine_permutation(size: int, rng: np.random.Generator) -> Callable[[int], int]:
    stride, shift = rng.integers(1, 2**62, 2).tolist()
    while size and math.gcd(stride, size) > 1:
        stride += 1
    return lambda slot: (slot * stride + shift) % size


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan, created by ``plan_mixture``.

    ``schedule`` has one row (``doc_id``, ``shard``, ``shard_order``) per sampled copy of a
    document. ``sizes`` and ``sources`` hold the per-document and per-source word counts.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def documents(self, shard_column: str | None = "shard") -> DataFrame:
        """Return the sampled documents, partitioned by shard and shuffled within each shard.

        All columns are retained. The shard ID is written to ``shard_column`` unless it is ``None``.
        """
        rows = self.docs.select("doc_id", struct("*").alias("row"))
        mixed = lookup_join(rows, self.schedule, ["doc_id"], "inner")
        if shard_column:
            mixed = mixed.withColumn(
                "row", col("row").withField(shard_column, col("shard"))
            )
        sharded = mixed.repartition("shard").sortWithinPartitions(
            "shard", "shard_order"
        )
        return sharded.select("row.*")

    def report(self) -> DataFrame:
        """Report each document's size, source size and target, and sampled words (``taken``)."""
        copies = self.schedule.groupBy("doc_id").agg(count("*").alias("copies"))
        stats = self.sizes.join(broadcast(self.sources), "number").join(
            copies, "doc_id", "left"
        )
        sampled_words = (zeroifnull("copies") * col("size")).alias("taken")
        return stats.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )


def plan_mixture(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 32_768,
    shard_blocks: int = 64,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture weighted by ``source``, targeting ``share`` times the corpus word count.

    ``weights`` may be a callable, which receives the distinct sources in code point order with
    null last. Null is a valid source, and sources without a weight are excluded. Documents are
    sampled whole and at most ``max_passes`` times, so a source deviates from its target by at
    most half its largest document. Documents with no words are excluded. Null and duplicate IDs
    are handled as in ``corpus.deduplicate_by_id``. The plan is deterministic for the same rows
    and seed, regardless of partitioning.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    with storage.Stages("mixing") as stages:
        sizes = stages.store(
            docs.select("doc_id", "source", word_count("text").alias("size"))
        )
        stats = _find_sources(sizes)
        totals = {row.source: row.words for row in stats}
        weights = weights(list(totals)) if callable(weights) else weights
        targets = allocate_source_budgets(
            totals, weights, share * sum(totals.values()), max_passes
        )
        sources = create_dataframe(
            spark,
            [
                (n, name, totals[name], float(targets[name]))
                for n, name in enumerate(totals)
            ],
            "number int, source string, source_size bigint, target double",
        )
        shuffled = storage.materialize(
            _shuffle_documents(sizes, stats, sources, seed), "mixing"
        )
        copies = stages.store(_expand_passes(shuffled, sources, block_words))

        block_counts = dict(copies.groupBy("number").agg(F.max("block") + 1).collect())
        quotas = tuple(
            block_counts.get(source_id, 0) for source_id in range(len(stats))
        )
        tree = ShardAllocationTree(quotas, math.ceil(sum(quotas) / shard_blocks), seed)
        shard_map = transform_rows(
            spark.range(tree.shards),
            tree.deal,
            "number int, block bigint, shard bigint",
        )
        sort_key = xxhash64("doc_id", "pass", lit(seed)).alias("shard_order")
        schedule = copies.join(shard_map, ["number", "block"]).select(
            "doc_id", "shard", sort_key
        )
        return Mixture(docs, shuffled, sources, storage.materialize(schedule, "mixing"))


def _find_sources(sizes: DataFrame) -> list[Row]:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("docs")
    )
    ordered = totals.withColumn("hash", key_hash(["source"])).orderBy(
        asc_nulls_last("source")
    )
    stats = ordered.limit(MAX_SOURCES + 1).collect()
    if len(stats) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return stats


def _shuffle_documents(
    sizes: DataFrame, stats: list[Row], sources: DataFrame, seed: int
) -> DataFrame:
    """Shuffle documents per source, adding source ``number`` and running word count ``ends``."""
    # Hashes are uniform, so a large source can be range-partitioned evenly without sampling.
    docs_per_chunk = sum(source.docs for source in stats) / get_max_chunks(
        sizes.sparkSession
    )
    steps = sorted(
        (row.hash, 2**64 // math.ceil(row.docs / docs_per_chunk) + 1) for row in stats
    )
    bounds = [
        (key, bound)
        for key, step in steps
        for bound in range(step - 2**63, 2**63, step)
    ]
    hashed = sizes.withColumn("draw", xxhash64("doc_id", lit(seed)))
    docs = (
        Timeline.of(hashed, ["source"], ["draw", "doc_id"], bounds)
        .scan(ends=total("size"))
        .rows
    )
    joined = docs.join(broadcast(sources), docs["source"].eqNullSafe(sources["source"]))
    return joined.select("doc_id", "number", "size", "ends")


def _expand_passes(
    shuffled: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per sampled document and ``pass``, with the ``block`` in which it starts.

    The final partial pass includes the documents that fit within the remaining budget, plus the
    one that best fills the gap.
    """
    docs = (
        shuffled.filter("size > 0")
        .join(broadcast(sources.filter("source_size > 0")), "number")
        .withColumn("full_passes", expr("bigint(round(target)) div source_size"))
        .withColumn("rest", expr("bigint(round(target)) % source_size"))
    )
    size = col("size")
    fits = col("ends") <= col("rest")
    totals = docs.groupBy("number").agg(
        F.sum(when(fits, size).otherwise(0)).alias("filled")
    )
    docs = docs.join(broadcast(totals), "number")

    gap = col("rest") - col("filled")
    best_fit = min_by("doc_id", struct(F.abs(size - gap), "ends"))
    fillers = (
        docs.filter(~fits & (size < 2 * gap))
        .groupBy("number")
        .agg(best_fit.alias("filler"))
    )
    is_filler = col("doc_id").eqNullSafe(col("filler"))

    n_passes = col("full_passes") + (fits | is_filler).cast("int")
    fills_gap = is_filler & (col("pass") == col("full_passes"))
    offset_in_pass = when(fills_gap, col("filled")).otherwise(col("ends") - size)
    return (
        docs.join(broadcast(fillers), "number", "left")
        .filter(n_passes > 0)
        .withColumn("pass", explode(sequence(lit(0), n_passes - 1)))
        .withColumn("start", col("pass") * col("source_size") + offset_in_pass)
        .selectExpr("doc_id", "number", "pass", f"start div {block_words} AS block")
    )
