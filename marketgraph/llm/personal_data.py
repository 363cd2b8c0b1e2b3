"""Detect and redact personal data (PII) with regular expressions and a trained tagger.

Four kinds are detected by regex, and their matches are always kept: ``email``, ``ip``, ``card`` and
``phone``. A linear-chain conditional random field (CRF) over word shapes covers other kinds. When
trained on the starter examples, it detects ``name``, ``address``, ``account`` and ``secret``, plus
``mailbox`` and ``telephone`` for formats that the regexes miss. Viterbi decoding runs on all lines
of a batch at once. No shuffle is required.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, xxhash64

from marketgraph.llm.kernels import crf
from marketgraph.llm.kernels.arrays import is_run_start
from marketgraph.llm.kernels.word_shapes import extract_features, tokenize
from marketgraph.llm.kernels.words import map_sections
from marketgraph.llm.tasks import map_texts

PATTERN_KINDS = ("email", "ip", "card", "phone")

SAMPLE_LINES = 5_000
MAX_EXAMPLE_CHARS = 2_000

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_FROM_DIGIT_OR_AT_PATTERN = re.compile("[0-9@].*")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_REG_PARAM = 0.05

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    """A labelled range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    """The model fitted by :func:`train`. Label 0 is non-PII, and label ``i + 1`` is ``kinds[i]``."""

    kinds: list[str]
    chain: crf.LinearChainCRF

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's spans sorted by start. On ties, regex spans come first, in kind order."""
        tagged = (
            [
                Span(kind, offset + start, offset + end)
                for offset, spans in sections
                for kind, start, end in spans
            ]
            for sections in map_sections(texts, self._tag)
        )
        return list(map(_merge_with_pattern_spans, texts, tagged))

    def redact(self, texts: list[str]) -> list[str | None]:
        """Return each text with its spans redacted, or ``None`` if it has no spans."""
        texts_with_spans = zip(texts, self.find(texts))
        return [
            _redact_spans(text, spans) if spans else None
            for text, spans in texts_with_spans
        ]

    def _tag(self, sections: list[str]) -> list[list[Span]]:
        tokens = tokenize(sections)
        section_spans: list[list[Span]] = [[] for _ in sections]
        scores = self.chain.scores([extract_features(tokens)])
        labels = self.chain.best_labels(scores, tokens.opens_line)
        is_start = is_run_start(labels) | tokens.opens_line
        first_tokens, last_tokens = (
            np.flatnonzero(mask & (labels > 0))
            for mask in (is_start, np.roll(is_start, -1))
        )
        for first, last in zip(first_tokens, last_tokens):
            section_idx = tokens.text_numbers[first]
            offset = tokens.texts.bounds[section_idx]
            start = int(tokens.starts[first] - offset)
            end = int(tokens.ends[last] - offset)
            section_spans[section_idx].append(
                Span(self.kinds[labels[first] - 1], start, end)
            )
        return section_spans


def train(
    examples: DataFrame,
    sample_lines: int = SAMPLE_LINES,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
) -> Tagger:
    """Fit the tagger on a DataFrame of ``text`` and labelled ``spans`` (kind, start, end).

    Uses at most ``sample_lines`` rows of up to ``max_example_chars`` characters. Null ``spans`` are
    treated as empty. If the sample has no spans, the tagger returns only regex matches.
    """
    eligible_df = examples.filter(length("text") <= max_example_chars).select(
        "text", "spans"
    )
    sample = eligible_df.orderBy(xxhash64("text"), "text").limit(sample_lines).collect()
    kinds = sorted({span.kind for row in sample for span in row.spans or ()})

    tokens = tokenize([row.text for row in sample])
    char_labels = np.zeros(len(tokens.texts.codes), np.int64)
    for offset, row in zip(tokens.texts.bounds, sample):
        for span in row.spans or ():
            char_labels[offset + span.start : offset + span.end] = (
                kinds.index(span.kind) + 1
            )
    labels = char_labels[tokens.starts]
    model = crf.fit(
        [extract_features(tokens)],
        labels,
        tokens.opens_line,
        len(kinds) + 1,
        _REG_PARAM,
    )
    return Tagger(kinds, model)


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of the PII in each ``text``: kind, start and end, in code points.

    Spans of different kinds can overlap. Tagger spans fully covered by regex matches are dropped.
    The tagger may split lines longer than 600,000 characters; regex matching never does.

    Returns one row per input row, including duplicates. Null or empty text has no spans, and long
    text is not truncated. Other columns pass through, including nulls. An existing ``spans`` column
    is overwritten.
    """
    return docs.withColumn("spans", map_texts(docs, tagger.find, pa.list_(_SPAN_TYPE)))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span detected by :func:`find` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. Text without spans (including null) and all
    other columns are unchanged.
    """
    return docs.withColumn(
        "text", coalesce(map_texts(docs, tagger.redact, pa.string()), "text")
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _merge_with_pattern_spans(text: str, tagged: list[Span]) -> list[Span]:
    """Return all regex spans in the text, plus the tagged spans that they do not fully cover."""
    spans = list(_find_pattern_spans(text))
    is_matched = np.zeros(len(text), bool)
    for span in spans:
        is_matched[span.start : span.end] = True
    spans += (span for span in tagged if not is_matched[span.start : span.end].all())
    return sorted(spans, key=lambda span: span.start)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield regex matches, skipping lines without a digit or an "@".

    Every pattern requires one of those characters, and no match crosses a line break.
    """
    for line_suffix in _FROM_DIGIT_OR_AT_PATTERN.finditer(text):
        line_start = text.rfind("\n", 0, line_suffix.start()) + 1
        for kind, start, end in _find_line_matches(
            text[line_start : line_suffix.end()]
        ):
            yield Span(kind, line_start + start, line_start + end)


def _find_line_matches(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    # Scanning backwards from the "@" is linear; a forward search would be quadratic on long words.
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(line):
        start = cursor + len(line[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        cursor = domain.end() if has_local_part else domain.start()
    for match in _IP_PATTERN.finditer(line):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(line):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(line):
        if 9 <= len(_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
