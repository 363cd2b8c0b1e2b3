"""Test chunked token IDs against the tokenizer, and packing against linear-search best fit."""

import math
import random
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketgraph.llm import jobs, packing
from tests.llm import corpora


def reference_pieces(rows, path: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces[
                doc_id, piece, start, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk)
            ] += 1
    return pieces


def check_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Assert that sequences have no gaps, overlaps or overflow, and return their token counts."""
    seq_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity
    return list(seq_lengths.values())


@given(
    st.integers(1, 70).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_tree_selects_best_fit_sequence(case):
    capacity, lengths = case
    tree = packing.OpenSequences(capacity)
    free_space = {}
    for length in lengths:
        best_fit = min(
            (free for free in free_space.values() if free >= length), default=capacity
        )
        sequence, offset = tree.place(length)
        assert free_space.get(sequence, capacity) == capacity - offset == best_fit
        free_space[sequence] = best_fit - length


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 60))))
def test_batch_placement_matches_sequential_placement(counts):
    batched = packing.OpenSequences(40)
    sequential = packing.OpenSequences(40)
    for length, count in counts:
        placements = [
            (sequence, run.offset + slot * length)
            for run in batched.place_many(length, count)
            for sequence in run.sequences
            for slot in range(run.each)
        ]
        assert placements == [sequential.place(length) for _ in range(count)]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.OpenSequences(8).place(9)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunking_preserves_token_ids(spark, name):
    rng = random.Random(0)
    path = corpora.vocabulary(name)
    alphabet = [*map(chr, range(0x20, 0x100)), *" .,'sS\n\t́" * 8]
    fuzz_rows = [(n, "".join(rng.choices(alphabet, k=30))) for n in range(100, 1_500)]
    rows = corpora.make_edge_case_rows() + fuzz_rows
    pieces = packing.tokenize_and_chunk(
        corpora.make_documents_df(spark, rows), path, capacity=64
    ).collect()
    assert Counter(map(tuple, pieces)) == reference_pieces(rows, path, 64)


def test_sharded_packing_places_each_piece_once_with_high_utilization(spark):
    rng = random.Random(0)
    path = corpora.vocabulary(jobs.PACKING_TOKENIZER)
    rows = [
        (n, corpora.generate_text(rng, rng.randint(0, 70))) for n in range(100, 900)
    ]
    rows += corpora.make_edge_case_rows(500)
    pieces = packing.tokenize_and_chunk(
        corpora.make_documents_df(spark, rows), path, capacity=128
    )
    packed = packing.pack(
        pieces.selectExpr("*", "'extra' AS offset"), 128, shard_pieces=250
    )

    actual = packed.collect()
    assert Counter(row[:5] for row in actual) == reference_pieces(rows, path, 128)
    seq_lengths = check_sequence_lengths(actual, 128)
    assert len(seq_lengths) <= 1.03 * sum(seq_lengths) / 128

    expected = defaultdict(bytes)
    for row in sorted(actual, key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in packing.sequences(packed).collect()
    } == expected


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_hot_key_is_distributed_across_shards(spark, hot_id):
    columns = (
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "0 AS piece",
        "1 + id % 50 AS length",
    )
    packed = packing.pack(
        spark.range(3_000).selectExpr(*columns), 128, shard_pieces=150
    ).collect()
    assert sum(check_sequence_lengths(packed, 128)) == 60 * sum(range(51))
    assert max(Counter(row.sequence_id % 20 for row in packed).values()) < 225


def test_sharded_packing_matches_global_best_fit_decreasing(spark):
    lengths = random.Random(0).choices(range(1, 129), k=900)
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            seq_length for seq_length in seq_lengths if seq_length + length <= 128
        ]:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)

    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack(pieces, 128, shard_pieces=50).collect()
    assert sorted(check_sequence_lengths(packed, 128)) == sorted(seq_lengths)
    assert sorted(packed) == sorted(packing.pack(pieces.repartition(3), 128).collect())


def test_empty_input_returns_no_pieces(spark):
    corpora.vocabulary(jobs.PACKING_TOKENIZER)
    assert jobs.build_packing_plan(corpora.make_documents_df(spark, [])).collect() == []


def test_job_uses_near_optimal_sequence_count(spark):
    path = corpora.vocabulary(jobs.PACKING_TOKENIZER)
    expected = reference_pieces(corpora.load_stored_texts(spark).items(), path, 4096)
    packed = jobs.packed_documents(spark, corpora.get_stored_tables_dir()).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*p[:4], crc32(p[4])) for p in expected
    )
    seq_lengths = check_sequence_lengths(packed, 4096)
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths) / 4096) + 1
