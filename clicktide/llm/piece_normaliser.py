"""The first stage of a SentencePiece transducer: character and whitespace normalisation."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from clicktide.llm import arrays
from clicktide.llm.byte_trie import Arcs, ByteTrie, character_starts

# SentencePiece models encode spaces as this character. Texts and pieces here use plain spaces.
SPACE_MARK = "\u2581"

_MAP_CHUNK_SIZE = 1 << 17


class CharacterMap:
    """A model's normalisation rules (e.g. NFKC), applied by longest match at each position.

    Model files serialise the rules as the byte size of a double-array trie, the trie itself, and
    the null-terminated replacements. The ``protected`` strings are never rewritten.
    """

    def __init__(self, compiled_rules: bytes, protected: Iterable[str]):
        trie_size = int.from_bytes(compiled_rules[:4], "little")
        units = np.frombuffer(compiled_rules, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        # Decode each trie unit's bit fields, as defined by the file format.
        self.label = units & 0x800000FF
        self.is_final = units & 0x100 > 0
        self.jump = (units >> 10) << np.where(units & 0x200, 8, 0)
        self.replacement_start = units & 0x7FFFFFFF

        self.replacements = np.frombuffer(
            compiled_rules, np.uint8, offset=4 + trie_size
        )
        self.replacement_ends = np.flatnonzero(self.replacements == 0)
        self.protected = ByteTrie(dict.fromkeys(protected, len(self.replacements)))

    def apply(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        matches = [self._matches(data, offsets), self.protected.matches(data, offsets)]
        selected = Arcs.union(matches).leftmost()
        edits = selected.take(selected.output < len(self.replacements))
        new_lengths = self.replacement_ends[
            self.replacement_ends.searchsorted(edits.output)
        ]
        new_lengths -= edits.output

        # Interleave unchanged input spans with replacements.
        starts, lengths = np.empty((2, 2 * len(new_lengths) + 1), np.int64)
        starts[::2], starts[1::2] = np.append(0, edits.stop), len(data) + edits.output
        lengths[::2], lengths[1::2] = (
            np.append(edits.start, len(data)) - starts[::2],
            new_lengths,
        )
        new_data = np.append(data, self.replacements)[
            arrays.concat_ranges(starts, lengths)
        ]
        offset_shifts = arrays.lengths_to_offsets(
            new_lengths - (edits.stop - edits.start)
        )
        new_offsets = offsets + offset_shifts[edits.start.searchsorted(offsets)]
        return arrays.to_binary_array(new_data, new_offsets).cast(pa.string())

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Return all rule matches, shortest first, with the start offsets of their replacements."""
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = character_starts(data)
        states = np.full(len(starts), self.jump[0])
        matches = []
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            is_match = self.label[states ^ next_bytes] == next_bytes
            starts = starts[is_match]
            units = (states ^ next_bytes)[is_match]
            length = length + 1
            states = units ^ self.jump[units]
            arcs = Arcs(starts, starts + length, self.replacement_start[states])
            matches.append(arcs.take(self.is_final[units]))
            in_bounds = starts + length < text_ends[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        return Arcs.union(matches)


class Normaliser:
    def __init__(self, spec: "model_format.NormalizerSpec", protected: Iterable[str]):
        self.adds_prefix = spec.add_dummy_prefix
        self.squeezes_spaces = spec.remove_extra_whitespaces
        compiled_rules = spec.precompiled_charsmap
        self.character_map = (
            CharacterMap(compiled_rules, protected) if compiled_rules else None
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if self.character_map:
            texts = arrays.apply_in_slices(
                self.character_map.apply, texts, _MAP_CHUNK_SIZE
            )
        if self.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.squeezes_spaces:
            texts = pc.utf8_rtrim(texts, " ")
            is_empty = pc.equal(texts, "")
        if self.adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(is_empty, "", " "), texts, ""
            )
        return texts
