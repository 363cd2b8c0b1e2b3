"""Vectorized word splitting over a batch of texts stored as one array of code points."""

import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import TypeVar

import numpy as np

from marketgraph.llm.kernels.arrays import (
    RollingHash,
    lengths_to_offsets,
    segment_ids,
    true_runs,
)

NEWLINE = ord("\n")

# Longer texts are processed in sections because the arrays use up to 100 bytes per character.
SECTION_CHARS = 400_000
LONGEST_SECTION = 1_000_000

_UP_TO_LAST_BLANK = re.compile(r".*\s", re.DOTALL)

_Result = TypeVar("_Result")


def _all_unicode_chars() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def character_set(test: str, extra: str = "") -> np.ndarray:
    """Build a boolean lookup table indexed by code point.

    An entry is true if the character satisfies the ``str`` predicate named by ``test``, such as
    ``isalpha``, or is in ``extra``.
    """
    table = getattr(np.strings, test)(_all_unicode_chars())
    table[[ord(character) for character in extra]] = True
    return table


@cache
def _lowercase_table() -> np.ndarray:
    table = _all_unicode_chars().view("<u4")
    for code_point in np.flatnonzero(character_set("isupper")):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table


class TextBatch:
    """Concatenated texts, each terminated by a newline so that no word spans two texts."""

    def __init__(self, texts: list[str]) -> None:
        joined = "".join(f"{text}\n" for text in texts)
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def look_up(self, table: np.ndarray) -> np.ndarray:
        """Map each character through a lookup table indexed by code point."""
        return table.take(self._indices)

    @cached_property
    def lowered(self) -> np.ndarray:
        """The lowercased code points, with positions preserved."""
        return self.look_up(_lowercase_table())

    def words(self, is_word_char: np.ndarray) -> "Words":
        """Return the maximal runs of word characters. The mask must exclude newlines."""
        return Words(self, *true_runs(is_word_char))

    @cached_property
    def _indices(self) -> np.ndarray:
        return self.codes.astype(np.intp)


@dataclass(frozen=True)
class Words:
    """Sorted, non-overlapping word spans in a :class:`TextBatch`."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each lowercased word."""
        return RollingHash(self.texts.lowered).of(self.starts, self.ends)

    @cached_property
    def opens_line(self) -> np.ndarray:
        """Whether each word is the first on its line."""
        return self.follow(np.flatnonzero(self.texts.codes == NEWLINE))

    def follow(self, breaks: np.ndarray) -> np.ndarray:
        """Flag the batch's first word and the first word after each position in ``breaks``."""
        is_first = np.zeros(len(self) + 1, bool)
        is_first[0] = True
        is_first[np.searchsorted(self.starts, breaks)] = True
        return is_first[:-1]


def hash_words(words: list[str]) -> np.ndarray:
    """Hash the words in the same way as :attr:`Words.hashes`."""
    batch = TextBatch(words)
    return Words(batch, batch.bounds[:-1], batch.bounds[1:] - 1).hashes


def map_sections(
    texts: list[str], func: Callable[[list[str]], list[_Result]], boundary: str = "\n"
) -> list[list[tuple[int, _Result]]]:
    """Apply ``func`` to each text's sections and return ``(offset, result)`` pairs per text.

    Sections end after a match of the regex ``boundary``, so ``func`` must not use context across
    it. With no match within :data:`LONGEST_SECTION` characters, a section ends after its last
    whitespace, or at that limit if it has none.
    """
    short_results = iter(
        func([text for text in texts if len(text) <= SECTION_CHARS] or [""])
    )

    def map_long_text(text: str) -> list[tuple[int, _Result]]:
        return [
            (start, *func([text[start:end]]))
            for start, end in _split_sections(text, boundary)
        ]

    return [
        map_long_text(t) if len(t) > SECTION_CHARS else [(0, next(short_results))]
        for t in texts
    ]


def _split_sections(text: str, boundary: str) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        end = min(start + LONGEST_SECTION, len(text))
        match = re.compile(boundary).search(text, start + SECTION_CHARS, end)
        if not match and end < len(text):
            match = _UP_TO_LAST_BLANK.match(text, start, end)
        end = match.end() if match else end
        yield start, end
        start = end
