"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored by its affixes, its character n-grams and its lexicon entry. Learned transition
weights link adjacent words on a line, and the forward-backward algorithm gives every word a
probability for each language. A text can therefore switch language at any word, and the document's
language is the one with the highest expected fraction of its words.

The model is fitted on a bounded sample. Inference requires no shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    substring,
    xxhash64,
)

from marketgraph.llm.kernels import crf
from marketgraph.llm.kernels.arrays import (
    RollingHash,
    lengths_to_offsets,
    index_in,
    is_run_start,
    segment_ids,
    concat_ranges,
)
from marketgraph.llm.kernels.fitting import sum_by
from marketgraph.llm.kernels.words import TextBatch, Words, map_sections, character_set
from marketgraph.llm.tasks import map_texts, text_or_empty, with_struct_fields

UNDETERMINED = "und"

SAMPLE_DOCS = 2_000
EXCERPT_CHARS = 400

# A document is unidentified unless one language accounts for at least this fraction of its words.
MIN_LANGUAGE_SHARE = 0.4

_AFFIX_LENGTHS = (2, 3, 4)
_SAMPLING_HASH_RANGE = 1 << 52
_PURITY_BUCKETS = 4
_WORDS_PER_SWITCH = 12
_WORDS_PER_CHAIN = 40
_REG_PARAM = 1.0

_SEGMENT_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


class _Lexicon(NamedTuple):
    """Maps known word hashes to their most frequent language and its bucketed share (purity)."""

    words: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray, n_languages: int) -> "_Lexicon":
        words, codes = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(words), n_languages), np.int64)
        np.add.at(counts, (codes, labels), 1)
        totals = counts.sum(axis=1)
        purity = _PURITY_BUCKETS * counts.max(axis=1) // totals
        entries = 1 + purity * n_languages + counts.argmax(axis=1)
        return cls(words[totals > 1], entries[totals > 1])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        return np.append(self.entries, 0)[index_in(hashes, self.words)]


class _SectionPrediction(NamedTuple):
    """A section's expected word count per language, and its runs as ``[start, end, label]``."""

    n_words: np.ndarray
    runs: list[list[int]]


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model fitted by :func:`train`."""

    languages: list[str]
    lexicon: _Lexicon
    chain: crf.LinearChainCRF

    def judge(self, texts: list[str]) -> pa.Array:
        """Predict the language, score and segments of each text."""
        return pa.array(
            map(self._verdict, map_sections(texts, self._label)), _PREDICTION_TYPE
        )

    def _label(self, sections: list[str]) -> list[_SectionPrediction]:
        words = _tokenize(sections)
        encoded = pa.array(words.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        scores = self.chain.scores(
            _extract_features(words, unique_idx, self.lexicon)
        ).take(codes, axis=0)
        marginals = self.chain.marginals(scores, words.opens_line)
        expected_counts = sum_by(words.text_numbers, marginals, len(sections))
        return list(
            map(
                _SectionPrediction,
                expected_counts,
                _label_runs(words, marginals.argmax(axis=1)),
            )
        )

    def _verdict(
        self, sections: list[tuple[int, _SectionPrediction]]
    ) -> tuple[str, float, list[tuple]]:
        n_words = sum(section.n_words for _, section in sections)
        if not n_words.any() or self.languages == [UNDETERMINED]:
            return UNDETERMINED, 0.0, []
        segments: list[tuple] = []
        for offset, section in sections:
            for start, end, label in section.runs:
                lang = self.languages[label]
                extends_previous = segments and segments[-1][2] == lang
                segment_start = (
                    segments.pop()[0] if extends_previous else offset + start
                )
                segments.append((segment_start, offset + end, lang))
        return self.languages[n_words.argmax()], n_words.max() / n_words.sum(), segments


def train(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Train a language identification model on the rows that have a ``text`` and a ``lang``.

    Training uses one excerpt of ``excerpt_chars`` characters from each of at most ``sample_docs``
    documents, sampled evenly across languages. Half are used to build the lexicon. The rest are
    split and shuffled into synthetic code-switched sequences, on which the CRF is fitted. With no
    labelled rows, the model always predicts ``und``.
    """
    sample = _sample_excerpts(labelled_df, sample_docs, excerpt_chars)
    languages = sorted(sample) or [UNDETERMINED]
    sample_sizes = np.array([len(sample[lang]) for lang in languages])
    words = _tokenize([excerpt for lang in languages for excerpt in sample[lang]])
    labels = segment_ids(sample_sizes)[words.text_numbers]
    lexicon_mask = (concat_ranges(0, sample_sizes) % 2 == 1)[words.text_numbers]
    lexicon = _Lexicon.of(
        words.hashes[lexicon_mask], labels[lexicon_mask], len(languages)
    )

    train_idx = _shuffle_word_runs(np.flatnonzero(~lexicon_mask))
    is_chain_start = np.arange(len(train_idx)) % _WORDS_PER_CHAIN == 0
    features = _extract_features(words, train_idx, lexicon)
    crf_model = crf.fit(
        features, labels[train_idx], is_chain_start, len(languages), _REG_PARAM
    )
    return LanguageModel(languages, lexicon, crf_model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``segments`` columns predicted from ``text``.

    The score is the expected fraction of words in the predicted language; ties go to the language
    name that sorts first. A segment is a run of words in one language, given as start and end
    offsets in code points, and lang. A line of over 600,000 characters may be split and labelled
    as several lines.

    Returns one row per input row, including duplicates. Texts that are null or have no letters get
    ``und`` with score 0, and long texts are not truncated. Only ``text`` is read. Other columns
    pass through, nulls included; output columns overwrite existing columns of the same name.
    """
    return with_struct_fields(docs, map_texts(docs, model.judge, _PREDICTION_TYPE))


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_share: float = MIN_LANGUAGE_SHARE
) -> DataFrame:
    """Keep the rows in which one language accounts for at least ``min_share`` of the words.

    All columns are preserved. A model with no learned languages only drops texts without letters.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        map_texts(docs, model.judge, _PREDICTION_TYPE)["score"] >= min_share
    )


def _sample_excerpts(
    labelled_df: DataFrame, n_docs: int, n_chars: int
) -> dict[str, list[str]]:
    """Return excerpts by language from a hash-based stratified sample of documents."""
    lang = col("lang").cast("string")
    text = make_valid_utf8(text_or_empty())
    labelled_df = labelled_df.filter(lang.isNotNull())
    counts = dict(
        labelled_df.groupBy(lang).count().orderBy(desc("count"), "lang").take(n_docs)
    )
    sample = defaultdict(list)
    if not counts:
        return sample

    # Approximate each document's random rank within its language from a hash to avoid a shuffle.
    doc_hash = pmod(xxhash64("doc_id", "text"), lit(_SAMPLING_HASH_RANGE))
    rank = (
        doc_hash
        / _SAMPLING_HASH_RANGE
        * map_from_arrays(lit(list(counts)), lit(list(counts.values())))[lang]
    )
    offset = (doc_hash % greatest(F.length(text) - n_chars, lit(1))).cast("int")
    candidates_df = labelled_df.filter((rank < n_docs) & (text != ""))
    excerpts_df = candidates_df.select(rank, lang, substring(text, offset + 1, n_chars))
    for _, language, excerpt in (
        excerpts_df.toDF("turn", "lang", "excerpt").sort("turn", "lang").take(n_docs)
    ):
        sample[language].append(excerpt)
    return sample


def _tokenize(texts: list[str]) -> Words:
    batch = TextBatch(texts)
    return batch.words(batch.look_up(character_set("isalpha")))


def _shuffle_word_runs(word_idx: np.ndarray) -> np.ndarray:
    """Split the word indices into runs of random length and shuffle the runs."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(word_idx)) < 1 / _WORDS_PER_SWITCH)
    return word_idx[np.argsort(rng.random(len(word_idx) + 1)[run_ids], kind="stable")]


def _extract_features(
    words: Words, word_idx: np.ndarray, lexicon: _Lexicon
) -> list[crf.Features]:
    lengths = words.ends[word_idx] - words.starts[word_idx]
    chars = words.texts.lowered[concat_ranges(words.starts[word_idx], lengths)].astype(
        np.uint64
    )
    offsets = lengths_to_offsets(lengths)
    starts, ends = offsets[:-1], offsets[1:]

    prev_chars = np.roll(chars, 1)
    next_chars = np.roll(chars, -1)
    prev_chars[starts] = next_chars[ends - 1] = 0
    bigrams = chars << np.uint64(21) | next_chars
    ngrams = [chars, bigrams, prev_chars << np.uint64(42) | bigrams]

    hasher = RollingHash(chars)
    word_features = [lexicon.look_up(words.hashes[word_idx])]
    for length in _AFFIX_LENGTHS:
        word_features.append(hasher.of(starts, np.minimum(starts + length, ends)))
        word_features.append(hasher.of(np.maximum(ends - length, starts), ends))
    return [
        crf.Features(crf.feature_ids(ngrams), lengths),
        crf.Features(crf.feature_ids(word_features, len(ngrams))),
    ]


def _label_runs(words: Words, labels: np.ndarray) -> list[list[list[int]]]:
    starts_run = is_run_start(words.text_numbers, labels)
    first_idx = np.flatnonzero(starts_run)
    last_idx = np.flatnonzero(np.roll(starts_run, -1))
    text_offsets = words.texts.bounds[words.text_numbers[first_idx]]
    starts = words.starts[first_idx] - text_offsets
    ends = words.ends[last_idx] - text_offsets
    runs = np.column_stack([starts, ends, labels[first_idx]]).tolist()
    return [
        runs[start:end]
        for start, end in pairwise(np.searchsorted(first_idx, words.bounds))
    ]
