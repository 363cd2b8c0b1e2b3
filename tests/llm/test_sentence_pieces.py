"""Test token IDs, byte offsets and decoded text against the sentencepiece library."""

import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from marketgraph.llm import jobs, sentence_pieces
from tests.llm import corpora


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protocol buffer field."""
    length, varint_prefix = len(payload), b""
    while length >= 0x80:
        varint_prefix = varint_prefix + bytes([length & 0x7F | 0x80])
        length = length >> 7
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([length]) + payload


def serialize_nfkc_normalizer(**options) -> bytes:
    return SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf", escape_whitespaces=True, **options
    ).serialized_model_proto()


# Protobuf fields appended to the model file to override its settings.
VARIANTS = {
    "as published": b"",
    "character map": serialize_nfkc_normalizer(
        add_dummy_prefix=True, remove_extra_whitespaces=False
    ),
    "trimmed blanks": serialize_nfkc_normalizer(
        add_dummy_prefix=True, remove_extra_whitespaces=True
    ),
    "no prefix": serialize_nfkc_normalizer(
        add_dummy_prefix=False, remove_extra_whitespaces=True
    ),
    "protected symbol": serialize_nfkc_normalizer()
    + encode_protobuf_field(1, encode_protobuf_field(1, "ＡB".encode()) + b"\x18\x04"),
    "blank as suffix": serialize_nfkc_normalizer(add_dummy_prefix=True)
    + encode_protobuf_field(2, b"\xc0\x01\x01"),
}


@pytest.mark.parametrize("variant", VARIANTS)
def test_ids_and_offsets_match_sentencepiece(spark, tmp_path, variant):
    model_proto = (
        Path(corpora.vocabulary(jobs.PIECE_MODEL)).read_bytes() + VARIANTS[variant]
    )
    (tmp_path / "pieces.model").write_bytes(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(0)
    alphabet = [*"ab  \n▁eＡBﬁ㍿½̣́¨　​\x01ｶﾞ가😀\U0001f9ff", "ＡB"]
    fuzz_rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(1, 12)))) for n in range(1_500)
    ]
    rows = corpora.make_edge_case_rows(20_000) + fuzz_rows

    docs = corpora.make_documents_df(spark, rows)
    encoded = sentence_pieces.encode(
        docs, str(tmp_path / "pieces.model"), True
    ).collect()

    assert len(encoded) == len(rows)
    for row in encoded:
        expected = processor.encode_as_offset_mapping((row.text or "").encode())
        assert row.ids == expected["ids"], row.text
        assert list(pairwise(row.offsets)) == expected["offsets"], row.text
        assert row.decoded == processor.decode(row.ids)


def test_encode_decode_round_trip(spark):
    model_path = corpora.vocabulary(jobs.PIECE_MODEL)
    encoded = sentence_pieces.encode(
        corpora.make_documents_df(spark, [(1, " Grüße\n😀")]), model_path
    )
    ids = encoded.select("ids").union(
        spark.createDataFrame([(None,)], "ids array<int>")
    )
    decoded = sentence_pieces.decode(ids, model_path).collect()
    assert [row.decoded for row in decoded] == [" Grüße\n😀", ""]


def test_empty_input_returns_no_rows(spark):
    model_path = corpora.vocabulary(jobs.PIECE_MODEL)
    assert (
        sentence_pieces.encode(
            corpora.make_documents_df(spark, []), model_path
        ).collect()
        == []
    )


def test_job_digests_match_sentencepiece(spark):
    processor = SentencePieceProcessor(model_file=corpora.vocabulary(jobs.PIECE_MODEL))
    expected = set()
    for doc_id, text in corpora.load_stored_texts(spark).items():
        ids = processor.encode(text)
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids)
        expected.add(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    actual = jobs.piece_round_trips(spark, corpora.get_stored_tables_dir()).collect()
    assert {row[:4] for row in actual} == expected
