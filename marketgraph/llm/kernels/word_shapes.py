"""Token features for PII detection: word shape, neighbouring shapes and nearby cue words."""

from functools import cache

import numpy as np

from marketgraph.llm.kernels import crf
from marketgraph.llm.kernels.arrays import (
    MIX_B,
    RollingHash,
    index_in,
    is_run_start,
    concat_ranges,
    true_runs,
)
from marketgraph.llm.kernels.words import TextBatch, Words, character_set, hash_words

# Words that indicate nearby PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora",
    "name": "name dear signed sincerely regards attn nom nombre",
    "telephone": "tel phone call fax mobile telefon téléphone teléfono",
    "secret": "token password passwd secret key api_key apikey bearer",
    "account": "ssn iban passport",
    "street": "street road avenue lane boulevard drive",
    "street first": "rue calle avenida",
    "at": "at (at)",
    "dot": "dot (dot)",
}

_SEPARATORS = "\"'=:,;<>[]{}|“”‘’«»"

# These characters are stripped from the end of a token.
_TRAILING_PUNCTUATION = ".!?*#$%&"

_SHAPE_RUNS = 8
_SIZE_BUCKETS = np.searchsorted([1, 2, 3, 5, 7, 11, 19, 31], np.arange(33)).astype(
    np.uint64
)
_MAX_DIGITS = 24


def tokenize(texts: list[str]) -> Words:
    """Split texts on whitespace and separators, stripping trailing punctuation from tokens."""
    batch = TextBatch(texts)
    is_token_char = ~batch.look_up(character_set("isspace", _SEPARATORS))
    starts, ends = true_runs(
        is_token_char & batch.look_up(character_set("isspace", _TRAILING_PUNCTUATION))
    )
    is_trailing = ~is_token_char[ends]
    is_token_char[concat_ranges(starts[is_trailing], (ends - starts)[is_trailing])] = (
        False
    )
    return batch.words(is_token_char)


def extract_features(tokens: Words) -> crf.Features:
    """Extract CRF features for each token, using only neighbours on the same line as context."""
    char_classes = tokens.texts.look_up(_character_classes())
    starts_run = is_run_start(char_classes)
    starts_run[tokens.starts] = True
    cumulative_runs = np.cumsum(starts_run, dtype=np.int32)
    first_run = cumulative_runs[tokens.starts] - 1
    end_run = cumulative_runs[tokens.ends - 1]
    # "McKay-7" has the shape "AaAa-0".
    shape_hasher = RollingHash(np.compress(starts_run, char_classes))
    shape = shape_hasher.of(first_run, np.minimum(end_run, first_run + _SHAPE_RUNS))

    n_digits = np.minimum(_count_chars(tokens, char_classes == ord("0")), _MAX_DIGITS)
    symbol_flags = _cross_features(
        *(_count_chars(tokens, char_classes == ord(char)) > 0 for char in "@/-")
    )
    length_bucket, run_count_bucket = (
        _SIZE_BUCKETS.take(count, mode="clip")
        for count in (tokens.ends - tokens.starts, end_run - first_run)
    )
    coarse_shape = _cross_features(
        length_bucket, run_count_bucket, n_digits > 0, symbol_flags
    )
    fine_shape = _cross_features(shape, n_digits)
    next_char_class = char_classes[tokens.ends]
    cue_hashes, cue_classes = _cue_table()
    cue = cue_classes[index_in(tokens.hashes, cue_hashes)]

    has_prev = ~tokens.opens_line
    has_next = ~np.roll(tokens.opens_line, -1)

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_prev

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values, -1) * has_next

    prev_cue = lag(cue)
    next_cue = lead(cue)
    left_context = lag(_cross_features(fine_shape, next_char_class))
    # Lists and noisy text have longer runs of a repeated word or shape than PII does.
    repeats_word = lag(tokens.hashes) == tokens.hashes
    repeats_shape = lag(fine_shape) == fine_shape
    is_in_shape_run = lag(repeats_shape) & repeats_shape & lead(repeats_shape)
    templates = [
        repeats_word,
        _cross_features(is_in_shape_run, n_digits),
        shape,
        fine_shape,
        coarse_shape,
        _cross_features(cue, symbol_flags),
        _cross_features(prev_cue, n_digits > 0, run_count_bucket > 1),
        _cross_features(prev_cue, lag(next_char_class), shape),
        _cross_features(lag(prev_cue), left_context, shape),
        _cross_features(lag(prev_cue), prev_cue, cue, next_cue, lead(next_cue)),
        _cross_features(next_cue, lead(next_cue), next_char_class, shape),
        _cross_features(left_context, fine_shape),
        _cross_features(fine_shape, next_char_class, lead(fine_shape)),
    ]
    return crf.Features(crf.feature_ids(templates))


def _cross_features(*features: np.ndarray) -> np.ndarray:
    """Hash several features into a single feature cross."""
    combined = features[0].astype(np.uint64)
    for feature in features[1:]:
        combined *= MIX_B
        combined += feature
    return combined


def _count_chars(tokens: Words, mask: np.ndarray) -> np.ndarray:
    """Count each token's characters selected by ``mask``, which must be false outside tokens."""
    token_idx = np.searchsorted(tokens.starts, np.flatnonzero(mask), "right") - 1
    return np.bincount(token_idx, minlength=len(tokens)).astype(np.uint64)


@cache
def _character_classes() -> np.ndarray:
    table = np.full(len(character_set("isalpha")), ord("~"), np.uint8)
    table[:128] = np.arange(128)
    for predicate, symbol in (("isalpha", "a"), ("isupper", "A"), ("isdigit", "0")):
        table[character_set(predicate)] = ord(symbol)
    return table


@cache
def _cue_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the cue word hashes and their class IDs, with a trailing 0 for non-cue words."""
    classes = {
        word: n
        for n, words in enumerate(CUE_WORDS.values(), 1)
        for word in words.split()
    }
    return hash_words(list(classes)), np.array([*classes.values(), 0], np.uint64)
