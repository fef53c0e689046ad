"""Shingling, MinHash signatures and pairwise comparison of the documents in a tile."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clicktide.llm import arrays
from clicktide.llm.words import split_words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<int>"

_SHINGLE_CHUNK_SIZE = 1_024


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over word shingle sets, with an inclusive threshold of ``percent``.

    Word comparison is case-insensitive for ASCII only. A text shorter than ``shingle_words``
    forms a single shingle. ``miss_chance`` bounds the MinHash false negative rate for pairs
    exactly at the threshold; the rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must lie in 1..100")
        if self.least_collisions < 1:
            raise ValueError("too few coordinates for this similarity and miss chance")

    @property
    def least_collisions(self) -> int:
        """Minimum number of equal coordinates for a candidate pair (a lower binomial quantile)."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        width = self.shingle_words
        for row_slice in arrays.text_slices(texts):
            words = split_words(pc.ascii_lower(texts[row_slice]))
            vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
            )
            # Zero-pad each text so that short texts still produce one full shingle.
            word_counts = np.diff(words.offsets)
            starts = arrays.lengths_to_offsets(word_counts + width)
            padded = np.zeros(starts[-1], np.uint64)
            padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes[
                words.ids
            ]
            shingles = arrays.window_hashes(padded, width)
            shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
            for start, count in zip(starts.tolist(), shingle_counts.tolist()):
                yield arrays.sorted_distinct(shingles[start : start + count])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, 128-bit digest and signature (``SKETCH_SCHEMA``)."""
        multipliers = (arrays.mix64(np.arange(self.coordinates)) | np.uint64(1))[
            :, None
        ]
        min_hashes = np.full(
            (len(texts), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        sizes, digests = [], []
        for signature, shingles in zip(min_hashes, self.shingle_sets(texts)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            for start in range(0, len(shingles), _SHINGLE_CHUNK_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_CHUNK_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        # Keep the low bits, which distinguish shingles; a minimum's high bits are mostly zero.
        low_bits = min_hashes.astype(np.int32).ravel()
        signatures = pa.FixedSizeListArray.from_arrays(low_bits, self.coordinates)
        columns = [
            pa.array(sizes),
            pa.array(digests),
            signatures.cast(pa.list_(pa.int32())),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )


def find_collisions(
    signatures: np.ndarray,
    prefixes: Iterable[tuple[np.ndarray, np.ndarray]],
    components: np.ndarray,
    least: int,
) -> np.ndarray:
    """Return an upper-triangular mask of a tile's pairs with ``least`` or more equal coordinates.

    Each document's prefix holds the ordered coordinates of its posting lists and a mask of the
    lists owned by this tile. A pair is compared only if this tile owns its first shared list.
    Pairs already in the same component are skipped.
    """
    matches = np.zeros((len(signatures), len(signatures)), bool)
    for i, (signature, (coordinates, is_owned)) in enumerate(
        zip(signatures[:-1], prefixes)
    ):
        later_rows = slice(i + 1, None)
        collisions = signatures[later_rows, coordinates] == signature[coordinates]
        owns_pair = collisions.any(axis=1) & is_owned[collisions.argmax(axis=1)]
        candidates = (
            i
            + 1
            + np.flatnonzero(owns_pair & (components[later_rows] != components[i]))
        )
        if len(candidates):
            matches[i, candidates] = (signatures[candidates] == signature).sum(
                axis=1
            ) >= least
    return matches


def find_spanning_edges(
    shingle_sets: list[np.ndarray],
    matches: np.ndarray,
    components: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Verify matches by exact Jaccard similarity and return a spanning forest over components."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = arrays.lengths_to_offsets(sizes)
    shingle_ids, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
    in_query = np.zeros(len(unique_shingles), bool)
    components, edges = components.copy(), []
    for i, size in enumerate(sizes):
        passes_size_filter = 100 * np.minimum(sizes, size) >= percent * np.maximum(
            sizes, size
        )
        others = np.flatnonzero(
            matches[i] & passes_size_filter & (components != components[i])
        )
        if not len(others):
            continue
        query_ids = shingle_ids[offsets[i] : offsets[i + 1]]
        in_query[query_ids] = True
        other_ids = shingle_ids[arrays.concat_ranges(offsets[others], sizes[others])]
        overlap = arrays.segment_sums(
            in_query[other_ids], arrays.lengths_to_offsets(sizes[others])
        )
        in_query[query_ids] = False
        verified = others[100 * overlap >= percent * (size + sizes[others] - overlap)]
        for other_component in set(components[verified].tolist()):
            edges.append((components[i], other_component))
            components[components == other_component] = components[i]
    return np.array(edges, np.int64).reshape(-1, 2).T
