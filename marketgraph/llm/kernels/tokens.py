"""Text encoding with a ``tokenizers`` definition and a word-level cache of token IDs."""

import json
import re
import struct

from tokenizers import Tokenizer

# About 50 MB in each Python worker.
_WORD_CACHE_SIZE = 345_000

# Normalizer and pre-tokenizer config that lowercases, drops whitespace, and passes each run of
# letters or punctuation to the model separately.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin-1 letters, which the config above only lowercases.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# A period or comma after a letter, where the pre-tokenizer would split anyway.
_PUNCTUATION_AFTER_LETTER = {
    b" "
    + mark: re.compile(
        re.escape(mark) + rb"(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))"
    )
    for mark in (b".", b",")
}

# Byte-level models represent unprintable bytes as code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(0x100)
]


class _WordCache(dict):
    """A cache of packed token IDs by word, populated on a miss and cleared when full."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode = tokenizer.encode
        self._tokenize = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word.isalpha() or _PLAIN_WORD.fullmatch(text)):
            ids = pack_ids(self._encode(text, add_special_tokens=False).ids)
        elif not text.islower():
            ids = self[text.lower().encode()]
        else:
            model_input = (
                text
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = pack_ids([token.id for token in self._tokenize(model_input)])
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes text as little-endian uint32 IDs, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        is_wordwise = all(
            config[step] == expected
            for step, expected in _WORDWISE_TOKENIZER_CONFIG.items()
        )
        preserves_added_tokens = all(
            re.fullmatch(r"<[^\s.,]+>", t["content"]) for t in config["added_tokens"]
        )
        self._words = (
            _WordCache(self._tokenizer)
            if is_wordwise and preserves_added_tokens
            else None
        )

    def encode(self, text: bytes) -> bytes:
        """Return the packed token IDs of ``text``, which must be valid UTF-8."""
        if self._words is None:
            return pack_ids(
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            )
        for replacement, pattern in _PUNCTUATION_AFTER_LETTER.items():
            text = pattern.sub(replacement, text)
        return b"".join(map(self._words.__getitem__, text.split()))


def pack_ids(ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
