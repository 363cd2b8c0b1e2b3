"""SentencePiece encoding with byte offsets into the original text for every piece.

This module normalises text by longest-prefix matching against the model's compiled character map,
recording the source offset of every byte. The ``sentencepiece`` library then tokenizes the result
with its own normalisation disabled, and piece boundaries are mapped back to source offsets. The
ids match those that the library returns for the original text.

Documents are processed independently, so no shuffle is required.
"""

import io
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from marketgraph.llm.kernels.arrays import lengths_to_offsets
from marketgraph.llm.kernels.normalizer import SPACE_MARKER, CharacterMap, Normalizer
from marketgraph.llm.tasks import map_texts, with_struct_fields

# Protobuf field numbers in the model file: the top-level message first, then its nested messages.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _KIND = 1, 3
_WHITESPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4

# The piece type that is exempt from normalisation, and the byte size of each fixed-width wire type.
_USER_DEFINED = 4
_FIXED_WIDTHS = {1: 8, 5: 4}

# Appending this to a serialised model clears its character map and disables both whitespace rules.
_NO_NORMALIZATION_SPEC = bytes.fromhex("1a06 1200 1800 2000")

_INT_LIST_TYPE = pa.list_(pa.int32())


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Add the piece ``ids`` of each ``text``, without BOS or EOS ids, and their ``offsets``.

    Piece ``i`` covers the UTF-8 bytes ``[offsets[i], offsets[i + 1])``. If one character produces
    several pieces, the last covers its bytes and the others have empty spans. ``with_decoded`` also
    decodes the ids into a ``decoded`` column in the same pass.

    Returns one row per input row, including duplicates. Null or empty text has no ids, and long
    text is not truncated. Other columns pass through, including nulls. Output columns overwrite
    existing columns of the same name.
    """
    fields = {"ids": _INT_LIST_TYPE, "offsets": _INT_LIST_TYPE}
    if with_decoded:
        fields["decoded"] = pa.string()
    encode_batch = partial(_encode_texts, Path(model_path).read_bytes(), with_decoded)
    return with_struct_fields(docs, map_texts(docs, encode_batch, pa.struct(fields)))


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ``ids`` are treated as empty."""
    model = Path(model_path).read_bytes()

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array(
                [processor.decode(ids.as_py() or []) for ids in batch], pa.string()
            )

    return encoded_df.withColumn("decoded", arrow_udf(decode_ids, "string")("ids"))


def _encode_texts(model: bytes, with_decoded: bool, texts: list[str]) -> pa.Array:
    encoder = _get_encoder(model)
    ids, offsets = zip(*(encoder.encode(text.encode()) for text in texts))
    fields = {"ids": _to_list_array(ids), "offsets": _to_list_array(offsets)}
    if with_decoded:
        fields["decoded"] = pa.array([encoder.decode(row) for row in ids], pa.string())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(rows: tuple[np.ndarray, ...]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(np.int32))


class _Encoder:
    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION_SPEC
        )
        self._normalizer = _load_normalizer(model)
        self._widths = np.array(
            [
                (
                    1
                    if self._processor.is_byte(piece_id)
                    else _piece_byte_length(self._processor.id_to_piece(piece_id))
                )
                for piece_id in range(self._processor.piece_size())
            ]
        )

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        data, source_offsets = self._normalizer.apply(text)
        normalized = data.tobytes()
        ids = np.array(self._segmenter.encode(normalized), np.int64)
        piece_lengths = self._widths[ids]
        if (ids == self._processor.unk_id()).any():
            # The length of an unknown piece cannot be derived from its id.
            piece_lengths = list(
                map(
                    _piece_byte_length,
                    self._segmenter.encode_as_pieces(normalized.decode()),
                )
            )
        return ids, source_offsets[lengths_to_offsets(piece_lengths)]

    def decode(self, ids: np.ndarray) -> str:
        return self._processor.decode(ids.tolist())


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _piece_byte_length(piece: str) -> int:
    return len(piece.encode().replace(SPACE_MARKER, b" "))


def _load_normalizer(model: bytes) -> Normalizer:
    user_defined_symbols = []
    specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
    for field_number, message in _fields(model):
        if field_number in specs:
            specs[field_number].update(_fields(message))
        elif (
            field_number == _PIECE
            and (piece := dict(_fields(message))).get(_KIND) == _USER_DEFINED
        ):
            user_defined_symbols.append(piece[_PIECE_TEXT])
    rules = specs[_NORMALIZER_SPEC]
    return Normalizer(
        character_map=(
            CharacterMap(rules[_CHARACTER_MAP]) if rules.get(_CHARACTER_MAP) else None
        ),
        protected=user_defined_symbols,
        trims_blanks=bool(rules.get(_REMOVE_EXTRA_WHITESPACES, True)),
        adds_blank=bool(rules.get(_ADD_DUMMY_PREFIX, True)),
        blank_is_suffix=bool(specs[_TRAINER_SPEC].get(_WHITESPACE_AS_SUFFIX, False)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else (byte & 0x7F) | _read_varint(stream) << 7
