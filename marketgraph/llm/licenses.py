"""Detect licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams labels each paragraph as a licence
family, ``unknown`` (a notice of an unrecognised licence) or ``none``. A holdout set is used to
calibrate the probabilities and choose a confidence threshold; notices below the threshold are also
labelled ``unknown``. A prediction is confirmed if the paragraph contains most of one of the
family's templates. Every paragraph is classified, and scanning requires no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from marketgraph.llm.kernels.arrays import GOLDEN_GAMMA, index_in, is_run_start
from marketgraph.llm.kernels.fitting import minimize, softmax, sum_by
from marketgraph.llm.kernels.words import (
    NEWLINE,
    TextBatch,
    Words,
    map_sections,
    character_set,
)
from marketgraph.llm.license_notices import NO_LICENSE, TEMPLATES, UNKNOWN
from marketgraph.llm.tasks import map_texts

SAMPLE_PARAGRAPHS = 10_000
MAX_EXAMPLE_CHARS = 2_000

# Minimum fraction of a template's word bigrams that must match to confirm a prediction.
CONFIRMATION_THRESHOLD = 0.75

# Allowed fraction of held-out unknown notices misclassified as a known family.
_FALSE_UNKNOWN_RATE = 0.01

_MIN_OCCURRENCES = 3
_HOLD_OUT_EVERY = 5
_PENALTY, _TOLERANCE = 0.1, 1e-3
_TEMPERATURES = np.geomspace(0.5, 8, 41)

# A newline ends a paragraph only after one of these characters; otherwise it is a line wrap.
_PARAGRAPH_ENDS = ".!?:\n"

_NOTICE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class _Presence(NamedTuple):
    """A sparse binary paragraph-by-n-gram feature matrix in sorted coordinate (COO) format."""

    paragraphs: np.ndarray
    grams: np.ndarray
    n_paragraphs: int

    @classmethod
    def of(
        cls,
        words: Words,
        paragraph_ids: np.ndarray,
        vocabulary: np.ndarray,
        n_paragraphs: int,
    ) -> "_Presence":
        row_ids, hashes = _hash_ngrams(words, paragraph_ids)
        ngram_ids = index_in(hashes, vocabulary)
        in_vocab = np.flatnonzero(ngram_ids >= 0)
        coords = np.sort(row_ids[in_vocab] << 32 | ngram_ids[in_vocab])
        coords = coords[is_run_start(coords)]
        return cls(coords >> 32, coords & 0xFFFFFFFF, n_paragraphs)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute class logits per paragraph. The last row of ``weights`` is the intercept."""
        logits = np.tile(weights[-1], (self.n_paragraphs, 1))
        row_starts = np.flatnonzero(is_run_start(self.paragraphs))
        logits[self.paragraphs[row_starts]] += np.add.reduceat(
            weights.take(self.grams, 0), row_starts
        )
        return logits


@dataclass(frozen=True)
class LicenseModel:
    """A classifier fitted by :func:`train`. ``classes`` starts with ``none`` and ``unknown``."""

    classes: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    least_probability: float
    templates: dict[str, list[frozenset]]

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """Return the licence notices found in each text."""
        boundary = f"[{_PARAGRAPH_ENDS}]\r?\n"
        return [
            [
                (offset + start, offset + end, *rest)
                for offset, notices in sections
                for start, end, *rest in notices
            ]
            for sections in map_sections(texts, self._scan_sections, boundary)
        ]

    def _scan_sections(self, sections: list[str]) -> list[list[tuple]]:
        words = _tokenize(sections)
        is_first_word = words.follow(_paragraph_breaks(words.texts))
        first_words = np.flatnonzero(is_first_word)
        last_words = np.flatnonzero(np.roll(is_first_word, -1))
        features = _Presence.of(
            words, np.cumsum(is_first_word) - 1, self.vocabulary, len(first_words)
        )
        probs = softmax(features.scores(self.weights))

        notices: list[list[tuple]] = [[] for _ in sections]
        for paragraph_id in np.flatnonzero(probs[:, 0] < 0.5):
            section_id = words.text_numbers[first_words[paragraph_id]]
            section_start = words.texts.bounds[section_id]
            start = int(words.starts[first_words[paragraph_id]] - section_start)
            end = int(words.ends[last_words[paragraph_id]] - section_start)
            prediction = self._verdict(
                sections[section_id][start:end], probs[paragraph_id]
            )
            notices[section_id].append((start, end, *prediction))
        return notices

    def _verdict(
        self, paragraph: str, probs: np.ndarray
    ) -> tuple[str, float, float, bool]:
        top_class = 1 + probs[1:].argmax()
        if (
            self.classes[top_class] == UNKNOWN
            or probs[top_class] < self.least_probability
        ):
            return UNKNOWN, float(probs[1]), 0.0, False
        bigrams = _word_bigrams(paragraph)
        family = self.classes[top_class]
        overlaps = (
            len(template & bigrams) / len(template)
            for template in self.templates[family]
        )
        max_overlap = max(overlaps, default=0.0)
        return (
            family,
            float(probs[top_class]),
            max_overlap,
            max_overlap >= CONFIRMATION_THRESHOLD,
        )


def train(
    examples: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = SAMPLE_PARAGRAPHS,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
) -> LicenseModel:
    """Fit and calibrate the classifier on a DataFrame with ``text`` and ``family`` columns.

    Uses at most ``max_examples`` distinct rows of up to ``max_example_chars`` characters, holding
    out a fifth for calibration. Rows with a null text or family are skipped. A model trained on no
    examples detects no notices.
    """
    valid_examples = (
        examples.select("text", "family")
        .dropna()
        .filter(length("text") <= max_example_chars)
    )
    sample = (
        valid_examples.distinct().orderBy(xxhash64("text"), "family").take(max_examples)
    )
    classes = list(
        dict.fromkeys([NO_LICENSE, UNKNOWN, *sorted(row.family for row in sample)])
    )
    labels = np.array([classes.index(row.family) for row in sample], np.int64)
    is_held_out = np.arange(1, len(sample) + 1) % _HOLD_OUT_EVERY == 0

    words = _tokenize([row.text for row in sample])
    row_ids, hashes = _hash_ngrams(words, words.text_numbers)
    ngrams, counts = np.unique(hashes[~is_held_out[row_ids]], return_counts=True)
    vocabulary = ngrams[counts >= _MIN_OCCURRENCES]
    features = _Presence.of(words, words.text_numbers, vocabulary, len(sample))
    weights = _fit(features, labels, ~is_held_out, len(vocabulary), len(classes))

    logits, labels = features.scores(weights)[is_held_out], labels[is_held_out]
    temperature = min(
        _TEMPERATURES, key=lambda t: _log_losses(logits / t, labels).sum()
    )
    false_match_probs = softmax(logits / temperature)[labels == 1, 2:].max(
        axis=1, initial=0
    )
    threshold = np.quantile(np.append(false_match_probs, 0), 1 - _FALSE_UNKNOWN_RATE)
    template_bigrams = {
        name: list(filter(None, map(_word_bigrams, templates.get(name, ()))))
        for name in classes
    }
    calibrated_weights = (weights / temperature).astype(np.float32)
    return LicenseModel(
        classes,
        vocabulary,
        calibrated_weights,
        max(0.5, float(threshold)),
        template_bigrams,
    )


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Add a ``notices`` column with one entry per paragraph of ``text`` that states a licence.

    Each notice has start and end offsets in code points, the predicted family and its probability,
    the matched fraction of the closest template, and whether that match confirms the prediction.
    Paragraphs over 600,000 characters may be split and classified in parts.

    Returns one row per input row, including duplicates. Null or empty texts have no notices, and
    long texts are not truncated. Ties between families are broken by name. Other columns pass
    through, nulls included; an existing ``notices`` column is overwritten.
    """
    return docs.withColumn(
        "notices", map_texts(docs, model.scan, pa.list_(_NOTICE_TYPE))
    )


def _tokenize(texts: list[str]) -> Words:
    batch = TextBatch(texts)
    return batch.words(batch.look_up(character_set("isalnum")))


def _paragraph_breaks(batch: TextBatch) -> np.ndarray:
    newlines = np.flatnonzero(batch.codes == NEWLINE)
    prev_positions = newlines - 1 - (batch.codes[newlines - 1] == ord("\r"))
    ends_paragraph = np.isin(
        batch.codes[prev_positions], list(map(ord, _PARAGRAPH_ENDS))
    )
    return np.append(newlines[ends_paragraph], batch.bounds)


def _hash_ngrams(
    words: Words, paragraph_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph id and hash of every unigram and within-paragraph bigram."""
    bigram_starts = np.flatnonzero(paragraph_ids[1:] == paragraph_ids[:-1])
    bigram_hashes = (
        words.hashes[bigram_starts] * GOLDEN_GAMMA + words.hashes[bigram_starts + 1]
    )
    return np.append(paragraph_ids, paragraph_ids[bigram_starts]), np.append(
        words.hashes, bigram_hashes
    )


def _word_bigrams(text: str) -> frozenset:
    return frozenset(pairwise(re.findall(r"[^\W_]+", text.lower())))


def _log_losses(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]


def _fit(
    features: _Presence,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_features: int,
    n_classes: int,
) -> np.ndarray:
    """Fit weights that minimise L2-regularised log loss on the rows in ``train_mask``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.scores(params.reshape(-1, n_classes))
        errors = (softmax(logits) - np.eye(n_classes)[labels]) * train_mask[:, None]
        feature_grads = sum_by(
            features.grams, errors.T.take(features.paragraphs, 1).T, n_features
        )
        loss = (
            _log_losses(logits, labels) @ train_mask + _PENALTY * (params @ params) / 2
        )
        return (
            loss,
            np.vstack([feature_grads, errors.sum(axis=0)]).ravel() + _PENALTY * params,
        )

    return minimize(objective, (n_features + 1) * n_classes, _TOLERANCE).reshape(
        -1, n_classes
    )
