"""A SentencePiece model compiled into a weighted transducer from UTF-8 bytes to piece ids.

The transducer is a cascade of three components:

- The *normaliser* applies the model's character mapping and whitespace rules.
- The *lexicon* is the closure of a byte trie of the pieces. Out-of-vocabulary characters get
  byte-fallback arcs, so every text has a path. A model without byte pieces emits its unknown
  piece for each run of such arcs.
- The *grammar* weights a piece given the previous one. In a unigram model the weight is the
  piece's negated score. In a BPE model it is 0 if the merge rules would leave the two pieces
  adjacent and infinite otherwise; exactly one path of a text is then finite, and that is its BPE
  encoding (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024).

Composing a text with them gives an acyclic lattice, and the encoding is its shortest path in the
tropical semiring. Lattices are solved in vectorised batches, one position at a time.
"""

import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from clicktide.llm import arrays
from clicktide.llm.byte_trie import Arcs, ByteTrie, character_starts
from clicktide.llm.piece_normaliser import SPACE_MARK, Normaliser

# Stored as plain ints because the protobuf classes cannot be serialised to executors.
_PIECE_TYPES = dict(model_format.ModelProto.SentencePiece.Type.items())

_NO_MERGE_RANK = np.iinfo(np.int32).max
_LATTICE_BYTES = 1 << 17
_MAX_WORD_LENGTH = 1_024
_WEIGHT_CACHE_SIZE = 1 << 18


class Lexicon:
    """A trie of the pieces, with byte-fallback arcs for out-of-vocabulary characters."""

    def __init__(self, pieces: Mapping[str, int], byte_ids: Sequence[int]):
        self.trie = ByteTrie(pieces)
        self.is_inside_piece = np.zeros((256, 256), bool)
        self.is_inside_piece[:, 0x80:0xC0] = True
        for piece in pieces:
            for pair in pairwise(piece.encode()):
                self.is_inside_piece[pair] = True
        self.byte_ids = np.array(byte_ids)
        self.longest_piece = max(len(piece.encode()) for piece in pieces)

    def cut_points(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions that no arc can span, which split the data into independent segments."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.is_inside_piece.ravel().take(
            data[:-1] * np.uint16(256) + data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Build the lattice arcs for all inputs."""
        arcs = self.trie.matches(data, offsets)
        char_starts = character_starts(data)
        # Start with each character's byte length, then zero it if an arc matches exactly that character.
        unknown_lengths = np.zeros(len(data), np.int64)
        unknown_lengths[char_starts] = np.diff(char_starts, append=len(data))
        unknown_lengths[
            arcs.start[arcs.stop - arcs.start == unknown_lengths[arcs.start]]
        ] = 0
        unknown_starts = np.flatnonzero(unknown_lengths)
        positions = arrays.concat_ranges(
            unknown_starts, unknown_lengths[unknown_starts]
        )
        return Arcs.union(
            [arcs, Arcs(positions, positions + 1, self.byte_ids[data[positions]])]
        )

    def arcs_in_order(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the arcs of one long input sorted by start position, composing it in chunks."""
        start = 0
        while start < len(data):
            stop = start + _LATTICE_BYTES
            while stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop += 1
            chunk = data[start : stop + self.longest_piece]
            arcs = np.array(self.compose(chunk, np.array([0, len(chunk)])))
            arcs[:2] += start
            chunk_arcs = arcs[:, arcs[0] < stop]
            yield from zip(*chunk_arcs[:, chunk_arcs[0].argsort()].tolist())
            start = stop


class UnigramGrammar:
    def __init__(
        self, scores: np.ndarray, pieces: Mapping[str, int], byte_ids: Sequence[int]
    ):
        self.costs = -scores
        # An unknown character costs 10 more than the rarest piece; its first byte carries the cost.
        self.costs[byte_ids] = self.costs[list(pieces.values())].max() + 10
        self.costs[byte_ids[0x80:0xC0]] = 0

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.costs[pieces]


class MergeGrammar:
    """A BPE grammar that allows two adjacent pieces only if no merge would cross their boundary.

    A piece's merge *history* lists, for each stage of merging its own characters, the leftmost
    and rightmost symbols and the rank of the next merge. Arcs are computed on demand by replaying
    two histories together, since a table of all pairs would have a billion entries.
    """

    def __init__(self, scores: np.ndarray, pieces: Mapping[str, int]):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in pieces.items()}
        # Reserve a sentinel id for the start of a text and for out-of-vocabulary characters.
        self.symbols = len(scores) + 1
        sentinel_id = self.symbols - 1
        merges = {
            pieces[piece[:split]] * self.symbols + pieces[piece[split:]]: rank
            for piece, rank in rank_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self.merges = pd.Index(list(merges))
        self.merge_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

        stages = [(sentinel_id, sentinel_id, _NO_MERGE_RANK)]
        self.history = np.zeros(self.symbols, np.int64)
        self.can_form = np.ones(self.symbols, bool)
        for piece, piece_id in pieces.items():
            self.history[piece_id] = len(stages)
            for parts, rank in _merge_stages(piece, rank_by_piece):
                stages.append(
                    (
                        pieces.get(parts[0], sentinel_id),
                        pieces.get(parts[-1], sentinel_id),
                        rank,
                    )
                )
            self.can_form[piece_id] = stages[-1][0] == piece_id
        self.left_end, self.right_end, self.next_rank = np.array(
            stages, np.int32
        ).T.copy()

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        codes, unique_pairs = pd.factorize(previous * self.symbols + pieces)
        return np.where(
            self._stay_apart(*np.divmod(unique_pairs, self.symbols)), 0.0, np.inf
        )[codes]

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        is_valid_pair = self.can_form[right_ids]
        pending = np.arange(len(left_ids))
        left = self.history[left_ids]
        right = self.history[right_ids]
        while len(pending):
            boundary_pair = (
                self.right_end[left] * np.int64(self.symbols) + self.left_end[right]
            )
            boundary_rank = self.merge_ranks[self.merges.get_indexer(boundary_pair)]
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            # The lowest rank merges first; ties go to the leftmost pair.
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid_pair[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid_pair


def _merge_stages(
    piece: str, rank_by_piece: Mapping[str, int]
) -> Iterator[tuple[list[str], int]]:
    """Yield a piece's parts and the next merge's rank before each merge and after the last one."""
    parts = list(piece)
    while True:
        candidates = (
            (rank_by_piece.get(a + b, _NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        rank, index = min(candidates, default=(_NO_MERGE_RANK, 0))
        yield parts, rank
        if rank == _NO_MERGE_RANK:
            return
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]


class UserDefinedPieces:
    """The user-defined pieces of a BPE model, which are matched left to right before any merge."""

    def __init__(self, pieces: Mapping[str, int]):
        self.trie = ByteTrie(pieces)
        self.spellings = pa.array(list(pieces), pa.large_binary())
        self.paths = pa.array(
            [[piece_id] for piece_id in pieces.values()], pa.list_(pa.int32())
        )

    def set_apart(
        self, boundaries: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Adjust the boundaries so that each user-defined piece forms exactly one segment."""
        matches = self.trie.matches(data, offsets).leftmost()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        is_boundary[
            arrays.concat_ranges(matches.start, matches.stop - matches.start)
        ] = False
        is_boundary[matches.start] = is_boundary[matches.stop] = True
        return np.flatnonzero(is_boundary)

    def override(self, segments: pa.Array, paths: pa.Array) -> pa.Array:
        return pc.coalesce(
            self.paths.take(pc.index_in(segments, self.spellings)), paths
        )


class PieceTransducer:
    """A SentencePiece-compatible encoder and decoder, built from the bytes of a model file."""

    def __init__(self, serialized_model: bytes):
        model = model_format.ModelProto.FromString(serialized_model)
        _validate_model(model)
        user_defined = _get_piece_ids(model, "USER_DEFINED")
        pieces = _restore_spaces(_get_piece_ids(model, "NORMAL"))
        user_pieces = _restore_spaces(user_defined)
        self.normaliser = Normaliser(model.normalizer_spec, protected=user_defined)

        # Bytes missing from the model get ids past the vocabulary, followed by the start-of-text id.
        byte_pieces = _get_piece_ids(model, "BYTE")
        vocab_size = len(model.pieces)
        byte_ids = [
            byte_pieces.get(f"<0x{byte:02X}>", vocab_size + byte) for byte in range(256)
        ]
        scores = np.pad([entry.score for entry in model.pieces], (0, 256))
        self.start_id = len(scores)
        self.has_bytes = len(byte_pieces) == 256
        (self.unknown_id,) = _get_piece_ids(model, "UNKNOWN").values()

        if model.trainer_spec.model_type == model_format.TrainerSpec.BPE:
            self.lexicon = Lexicon(pieces, byte_ids)
            self.grammar = MergeGrammar(scores, pieces)
            self.fixed = UserDefinedPieces(user_pieces) if user_pieces else None
        else:
            # A user-defined piece is scored with a length bonus instead of a log probability.
            for piece, piece_id in user_defined.items():
                scores[piece_id] = 0.1 * (len(piece.encode()) - 1)
            self.lexicon = Lexicon(pieces | user_pieces, byte_ids)
            self.grammar = UnigramGrammar(scores, pieces, byte_ids)
            self.fixed = None

        surfaces = [
            _surface_form(entry, model.trainer_spec.unk_surface)
            for entry in model.pieces
        ]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        # At the start of a text, decoding strips one space and skips pieces that produce no output.
        collapses_spaces = self.normaliser.squeezes_spaces
        is_word_start = np.array(
            [entry.piece.startswith(SPACE_MARK) for entry in model.pieces]
        )
        self.loses_space = is_word_start & (
            self.normaliser.adds_prefix or collapses_spaces
        )
        self.is_silent = pc.binary_length(self.surfaces).to_numpy() == (
            is_word_start & collapses_spaces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids, preserving nulls. Duplicate segments are encoded once."""
        data, offsets = arrays.flatten_bytes(self.normaliser.apply(texts))
        boundaries = self.lexicon.cut_points(data, offsets)
        if self.fixed:
            boundaries = self.fixed.set_apart(boundaries, data, offsets)
        segments = arrays.to_binary_array(data, boundaries).dictionary_encode()
        paths = self._solve(segments.dictionary)
        if self.fixed:
            paths = self.fixed.override(segments.dictionary, paths)
        paths = paths.take(segments.indices)
        ids = paths.values
        ends = paths.offsets.take(np.searchsorted(boundaries, offsets))
        if not self.has_bytes:
            ids, ends = self._bytes_as_unknown(ids.to_numpy(), ends.to_numpy())
        return pa.ListArray.from_arrays(ends, ids, mask=texts.is_null())

    def _bytes_as_unknown(
        self, ids: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse each run of byte-fallback ids within a text into one unknown piece."""
        is_byte = ids >= len(self.surfaces)
        keep_mask = (
            ~is_byte
            | arrays.run_starts(is_byte)
            | arrays.run_starts(arrays.parent_indices(ends))
        )
        new_ends = arrays.lengths_to_offsets(
            arrays.segment_sums(keep_mask, ends)
        ).astype(np.int32)
        return np.where(is_byte, self.unknown_id, ids)[keep_mask], new_ends

    def _solve(self, segments: pa.Array) -> pa.Array:
        """Find each segment's shortest path, batching words and solving oversized segments one by one."""

        @lru_cache(_WEIGHT_CACHE_SIZE)
        def get_weight(previous: int, piece: int) -> float:
            return self.grammar.weights(np.array([previous]), np.array([piece])).item()

        is_long = pc.binary_length(segments).to_numpy() > _MAX_WORD_LENGTH
        batched_paths = arrays.apply_in_slices(
            self._shortest_paths, segments.filter(~is_long), _LATTICE_BYTES
        )
        long_segments = (
            np.frombuffer(segment.as_py(), np.uint8)
            for segment in segments.filter(is_long)
        )
        long_paths = pa.array(
            [self._long_path(data, get_weight) for data in long_segments],
            batched_paths.type,
        )
        return pa.concat_arrays([batched_paths, long_paths]).take(
            is_long.argsort(kind="stable").argsort()
        )

    def _long_path(
        self, data: np.ndarray, get_weight: Callable[[int, int], float]
    ) -> list[int]:
        """Like ``_shortest_paths``, but stream one input's arcs without materialising its lattice."""
        distance = array("d", [0.0]) + array("d", [np.inf]) * len(data)
        last_piece = array("i", [self.start_id]) * len(distance)
        predecessor = array("i", [0]) * len(distance)
        for start, stop, piece in self.lexicon.arcs_in_order(data):
            new_distance = distance[start] + get_weight(last_piece[start], piece)
            if new_distance < distance[stop]:
                distance[stop], last_piece[stop], predecessor[stop] = (
                    new_distance,
                    piece,
                    start,
                )
        path, state = [], len(data)
        while state:
            path.append(last_piece[state])
            state = predecessor[state]
        return path[::-1]

    def _shortest_paths(self, segments: pa.Array) -> pa.Array:
        """Return the piece ids on each input's shortest path.

        One state per position is enough: a unigram weight ignores the previous piece, and under
        merge rules only one piece can end a finite path at any position.
        """
        data, offsets = arrays.flatten_bytes(segments)
        arcs = self.lexicon.compose(data, offsets)
        segment_indices = arrays.parent_indices(offsets)[arcs.start]
        depths = arcs.start - offsets[segment_indices]
        depth_order = depths.astype(np.min_scalar_type(depths.max(initial=0))).argsort(
            kind="stable"
        )
        # An input of n bytes has n + 1 states.
        sources = (arcs.start + segment_indices)[depth_order]
        targets = (arcs.stop + segment_indices)[depth_order]
        pieces = arcs.output[depth_order]
        state_offsets = offsets + np.arange(len(offsets))

        distance = np.full(state_offsets[-1], np.inf)
        distance[state_offsets[:-1]] = 0
        last_piece = np.full(len(distance), self.start_id)
        predecessor = np.full(len(distance), -1)
        for start, stop in pairwise(arrays.lengths_to_offsets(np.bincount(depths))):
            source = sources[start:stop]
            target = targets[start:stop]
            piece = pieces[start:stop]
            new_distance = distance[source] + self.grammar.weights(
                last_piece[source], piece
            )
            improved = np.flatnonzero(new_distance < distance[target])
            target = target[improved]
            distance[target], predecessor[target] = (
                new_distance[improved],
                source[improved],
            )
            last_piece[target] = piece[improved]

        on_path = np.zeros(len(distance), bool)
        states = state_offsets[1:] - 1
        while len(states := states[predecessor[states] >= 0]):
            on_path[states] = True
            states = predecessor[states]
        ends = arrays.lengths_to_offsets(arrays.segment_sums(on_path, state_offsets))
        return pa.ListArray.from_arrays(
            ends.astype(np.int32), last_piece[on_path].astype(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode piece ids to text, preserving nulls. Each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = arrays.flatten_values(id_lists)
        if not np.all((ids >= 0) & (ids < len(self.surfaces))):
            raise ValueError("a piece id is null or outside the model's vocabulary")
        data, byte_offsets = arrays.flatten_bytes(self.surfaces.take(ids))
        emitting_indices = np.append(np.flatnonzero(~self.is_silent[ids]), len(ids))
        first_indices = np.minimum(
            emitting_indices[emitting_indices.searchsorted(offsets[:-1])], offsets[1:]
        )
        starts = byte_offsets[first_indices]
        stops = byte_offsets[offsets[1:]]
        non_empty_rows = np.flatnonzero(starts < stops)
        starts[non_empty_rows] += self.loses_space[ids[first_indices[non_empty_rows]]]
        texts = [_decode_utf8(data[start:stop]) for start, stop in zip(starts, stops)]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


def _get_piece_ids(model: "model_format.ModelProto", kind: str) -> dict[str, int]:
    return {
        entry.piece: i
        for i, entry in enumerate(model.pieces)
        if entry.type == _PIECE_TYPES[kind]
    }


def _restore_spaces(pieces: Mapping[str, int]) -> dict[str, int]:
    return {
        piece.replace(SPACE_MARK, " "): piece_id for piece, piece_id in pieces.items()
    }


def _surface_form(
    entry: "model_format.ModelProto.SentencePiece", unk_surface: str
) -> bytes:
    """Return the bytes that a piece decodes to."""
    if entry.type == _PIECE_TYPES["BYTE"]:
        return bytes.fromhex(entry.piece.strip("<>").removeprefix("0x"))
    special_surfaces = {
        _PIECE_TYPES["UNKNOWN"]: unk_surface,
        _PIECE_TYPES["CONTROL"]: "",
    }
    return special_surfaces.get(
        entry.type, entry.piece.replace(SPACE_MARK, " ")
    ).encode()


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", str(data, "utf-8", "surrogateescape")
        )


def _validate_model(model: "model_format.ModelProto") -> None:
    trainer = model.trainer_spec
    checks = {
        "is neither BPE nor unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "does not mark spaces": not model.normalizer_spec.escape_whitespaces,
        "has a plain space in a piece": any(
            " " in entry.piece for entry in model.pieces
        ),
        "maps characters when decoding": model.denormalizer_spec.precompiled_charsmap,
        "has unused pieces": _get_piece_ids(model, "UNUSED"),
    }
    for reason, is_unsupported in checks.items():
        if is_unsupported:
            raise ValueError(f"cannot compile a model that {reason}")
