"""Test matching statistics and repeated span removal against a brute-force substring search."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgraph.llm import jobs, repeated_spans
from marketgraph.llm.kernels.arrays import lengths_to_offsets
from marketgraph.llm.kernels.run_index import RunIndex
from tests.llm import corpora

STRINGS = st.lists(st.text("ab\x00é", min_size=1, max_size=250), min_size=1, max_size=5)


def to_buffer_and_offsets(strings: list[bytes]) -> tuple[np.ndarray, ...]:
    offsets = lengths_to_offsets([len(string) for string in strings])
    return np.frombuffer(b"".join(strings), np.uint8), offsets[:-1], offsets[1:]


def reference_span_removals(rows, width: int = 50) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_ngram.setdefault(data[start : start + width], doc_id)
                != doc_id
            ):
                mask[start : start + width] = b"\x01" * width
        spans = tuple(run.span() for run in re.finditer(b"\x01+", mask))
        retained = bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        results.append((doc_id, len(data), spans, retained))
    return results


def make_rows_with_repeated_spans() -> list[tuple]:
    rng = random.Random(0)
    original = corpora.generate_text(rng, 900, "fr")
    boilerplate = corpora.generate_text(rng, 14, "de")
    passage = corpora.generate_text(rng, 30)
    texts = [
        *[original] * 10,
        *(
            corpora.apply_random_edits(rng, original, rng.randint(1, 60))
            for _ in range(30)
        ),
        *(
            f"{corpora.generate_text(rng, 9)}\n{boilerplate}\n{corpora.generate_text(rng, 9)}"
            for _ in range(300)
        ),
        *(f"<{n}>{passage[:n]}[{n}]" for n in (48, 49, 50, 51)),
        *("a" * n for n in (49, 50, 51, 3_000)),
        *("".join(rng.choices(["ab" * 9, "abc" * 7], k=12)) for _ in range(40)),
        corpora.generate_text(rng, 20) * 4,
    ]
    rng.shuffle(texts)
    boundary_rows = [
        (1_000, passage[60:90]),
        (1_001, passage[90:120]),
        (1_002, passage[60:120]),
    ]
    return [
        *enumerate(texts, 100),
        *boundary_rows,
        (None, boilerplate),
        *corpora.make_edge_case_rows(30_000),
    ]


@settings(deadline=None, max_examples=60)
@given(STRINGS, STRINGS, st.integers(1, 20))
def test_matching_statistics(corpus, queries, limit):
    corpus = [text.encode() for text in corpus]
    queries = [text.encode() for text in queries] + [b"z" + corpus[0] * 3]
    index = RunIndex(*to_buffer_and_offsets(corpus), limit)
    _, lengths = index.matching_statistics(*to_buffer_and_offsets(queries))
    assert lengths.tolist() == [
        max(
            n
            for n in range(min(limit, len(pattern) - start) + 1)
            if any(pattern[start : start + n] in text for text in corpus)
        )
        for pattern in queries
        for start in range(len(pattern) + 1)
    ]


def test_duplicates_do_not_increase_index_run_count():
    text = corpora.generate_text(random.Random(0), 200).encode()
    assert (
        RunIndex(*to_buffer_and_offsets([text] * 100), 50).n_runs
        == RunIndex(*to_buffer_and_offsets([text]), 50).n_runs
    )


@pytest.mark.parametrize(
    ("is_cramped", "width"), [(False, 50), (True, 50), (False, 17)]
)
def test_removals_match_reference(
    spark, nothing_is_broadcast, monkeypatch, is_cramped, width
):
    if is_cramped:
        sizes = {"SLAB": 9_000, "BUCKET": 100_000, "SHARD": 20_000, "GROUP": 1_500}
        for name, n_bytes in sizes.items():
            monkeypatch.setattr(repeated_spans, f"{name}_BYTES", n_bytes)
    rows = make_rows_with_repeated_spans()
    results = repeated_spans.remove_repeated_spans(
        corpora.make_documents_df(spark, rows), width
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in results
    ]
    assert Counter(actual) == Counter(reference_span_removals(rows, width))


@pytest.mark.parametrize("texts", [[], [None], ["", "short"], ["once " * 30]])
def test_corpus_without_cross_document_repeats_is_unchanged(spark, texts):
    actual = repeated_spans.remove_repeated_spans(
        corpora.make_documents_df(spark, list(enumerate(texts)))
    )
    assert [row.kept.decode() for row in sorted(actual.collect())] == [
        text or "" for text in texts
    ]


def test_job_removal_summary_matches_reference(spark):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_span_removals(
            corpora.load_stored_texts(spark).items()
        )
    }
    actual = jobs.repeats_removed(spark, corpora.get_stored_tables_dir()).collect()
    assert set(map(tuple, actual)) == expected
