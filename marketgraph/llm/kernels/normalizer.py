"""SentencePiece normalization that tracks the source offset of each output byte."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from marketgraph.llm.kernels.arrays import concat_ranges

# The symbol SentencePiece uses to represent a space within pieces.
SPACE_MARKER = "▁".encode()

_SPACE_BYTE = ord(" ")


class Aligned(NamedTuple):
    """Bytes and their source offsets, with one extra offset marking the end of the source."""

    data: np.ndarray
    sources: np.ndarray

    def keep(self, mask: np.ndarray) -> "Aligned":
        """Filter the bytes and their offsets by ``mask``, preserving the end offset."""
        return Aligned(self.data[mask], self.sources[np.append(mask, True)])


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, then their replacements.

    A 32-bit unit of the trie holds its label in bits 0 to 7 and 31, a key's end in bit 8, and from
    bit 10 on the offset of its children, which bit 9 multiplies by 256. The child with label 0 of a
    key's end holds the position of the replacement, which a zero byte ends.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        self._pool = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._pool_ends = np.flatnonzero(self._pool == 0)

    def apply(self, text: bytes, protected: Sequence[bytes]) -> tuple[Aligned, int]:
        """Apply longest-match replacements left to right, leaving ``protected`` strings unchanged.

        Also return the source offset of the first match whose output is not a single space.
        """
        data = np.frombuffer(text, np.uint8)
        match_lengths, pool_offsets = self._longest_keys(data)
        output_lengths = (
            self._pool_ends[np.searchsorted(self._pool_ends, pool_offsets)]
            - pool_offsets
        )

        # Unchanged bytes map to themselves through a copy of the text appended to the pool.
        is_unchanged = match_lengths == 0
        match_lengths[is_unchanged] = 1
        for symbol in sorted(protected, key=len):
            positions = _find_occurrences(text, symbol)
            match_lengths[positions], is_unchanged[positions] = len(symbol), True
        output_lengths[is_unchanged], pool_offsets[is_unchanged] = match_lengths[
            is_unchanged
        ], len(self._pool) + np.flatnonzero(is_unchanged)

        is_match_start = np.ones(len(data), bool)
        prev_end = 0
        multibyte_starts = np.flatnonzero(match_lengths > 1)
        for start, end in zip(
            multibyte_starts.tolist(),
            (multibyte_starts + match_lengths[multibyte_starts]).tolist(),
        ):
            if start >= prev_end:
                is_match_start[start + 1 : end], prev_end = False, end
        starts = np.flatnonzero(is_match_start)
        pool = np.append(self._pool, data)
        pool_offsets = pool_offsets[starts]
        output_lengths = output_lengths[starts]
        source_offsets = np.append(
            np.repeat(_character_starts(text)[starts], output_lengths), len(data)
        )
        content_start = starts[
            (output_lengths != 1) | (pool[pool_offsets] != _SPACE_BYTE)
        ].min(initial=len(data))
        return (
            Aligned(pool[concat_ranges(pool_offsets, output_lengths)], source_offsets),
            content_start,
        )

    def _longest_keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest trie match's length and replacement offset at every position."""
        lengths, pool_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), _child_offsets(self._units[0]))
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            units = self._units[nodes]
            is_match = (units & 0x800000FF) == labels
            starts, units, nodes = (
                starts[is_match],
                units[is_match],
                nodes[is_match] ^ _child_offsets(units[is_match]),
            )
            depth += 1
            is_terminal = (units & 0x100) > 0
            lengths[starts[is_terminal]] = depth
            pool_offsets[starts[is_terminal]] = (
                self._units[nodes[is_terminal]] & 0x7FFFFFFF
            )
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return lengths, pool_offsets


def _character_starts(text: bytes) -> np.ndarray:
    """Return the start offset of each byte's UTF-8 character, followed by the text length."""
    is_char_start = np.append(np.frombuffer(text, np.uint8) & 0xC0 != 0x80, True)
    return np.maximum.accumulate(np.arange(len(is_char_start)) * is_char_start)


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _find_occurrences(text: bytes, symbol: bytes) -> list[int]:
    positions = [-1]
    while (position := text.find(symbol, positions[-1] + 1)) >= 0:
        positions.append(position)
    return positions[1:]


class Normalizer(NamedTuple):
    """A model's text normalizer. Both spaces and space markers are output as byte 32."""

    character_map: CharacterMap | None
    protected: Sequence[bytes]
    trims_blanks: bool
    adds_blank: bool
    blank_is_suffix: bool

    def apply(self, text: bytes) -> Aligned:
        """Normalize ``text``, which must be valid UTF-8."""
        if self.character_map:
            aligned, content_start = self.character_map.apply(text, self.protected)
        else:
            aligned = Aligned(np.frombuffer(text, np.uint8), _character_starts(text))
            content_start = len(text) - len(text.lstrip(b" "))
        start = content_start if self.trims_blanks else 0
        if self.trims_blanks:
            is_space = aligned.data == _SPACE_BYTE
            aligned = aligned.keep(~(is_space & np.append(True, is_space)[:-1]))
        if start == len(text):
            return aligned

        data, source_offsets = _replace_space_markers(aligned)
        space = np.array([_SPACE_BYTE], np.uint8)
        if self.adds_blank and not self.blank_is_suffix:
            data = np.concatenate([space, data])
            source_offsets = np.append(start, source_offsets)
        if self.trims_blanks:
            length = len(data.tobytes().rstrip(b" "))
            data = data[:length]
            source_offsets = source_offsets[: length + 1]
        if self.adds_blank and self.blank_is_suffix:
            data = np.concatenate([data, space])
            source_offsets = np.append(source_offsets, source_offsets[-1])
        return Aligned(data, source_offsets)


def _replace_space_markers(aligned: Aligned) -> Aligned:
    marker_starts = np.array(
        _find_occurrences(aligned.data.tobytes(), SPACE_MARKER), np.int64
    )
    if not len(marker_starts):
        return aligned
    data = aligned.data.copy()
    keep_mask = np.ones(len(aligned.data), bool)
    data[marker_starts] = _SPACE_BYTE
    keep_mask[
        concat_ranges(
            marker_starts + 1, np.full(len(marker_starts), len(SPACE_MARKER) - 1)
        )
    ] = False
    return aligned._replace(data=data).keep(keep_mask)
