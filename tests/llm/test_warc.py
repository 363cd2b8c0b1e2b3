"""Tests that pages round-trip through WARC archives without loading whole records into memory."""

import gzip
import io
import random
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from marketgraph.llm import warc
from marketgraph.llm.kernels.warc_format import Chunk, RecordWriter, read_records
from tests.llm import corpora

SCHEMA = "page_id long, url string, html string"

LARGE_TEXT = corpora.generate_text(random.Random(0), 30_000, "fr")

# Synthetic pages. One URL and one payload contain WARC syntax.
PAGES = [
    (7, "http://example.org/large", LARGE_TEXT),
    (0, "http://example.org/é ü", LARGE_TEXT),
    (None, "http://example.org/unnumbered", LARGE_TEXT),
    (1, None, None),
    (2, "http://example.org/\r\nWARC-Type: revisit", ""),
    (3, "http://example.org/a", "x" * 99),
    (4, "http://example.org/b", "x" * 99),
    (5, "http://example.org/c", "é" * 50),
    (6, "http://example.org/d", "é" * 50),
    (6, "http://example.org/d", "é" * 50),
    (8, "http://example.org/e", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "http://example.org/f", "y" * 2_000),
]
REVISITS = {7: 0, None: 0, 6: 5}


def build_archive(parts: list[bytes], digest: str | None = None) -> bytes:
    sink, n_bytes = io.BytesIO(), sum(map(len, parts))
    record = Chunk(
        "urn:uuid:1", 0, False, "response", 1, None, None, n_bytes, digest, b""
    )
    writer = RecordWriter(sink, record, "2026-01-01T00:00:00Z")
    for chunk_no, data in enumerate(parts):
        writer.write(
            record._replace(
                chunk_no=chunk_no, is_last=chunk_no == len(parts) - 1, data=data
            )
        )
    return sink.getvalue()


def test_pages_round_trip_in_chunks_with_running_digests(
    spark, folder, nothing_is_broadcast
):
    chunks_df = warc.build_page_chunks(
        corpora.make_documents_df(spark, PAGES, SCHEMA), chunk_bytes=1_000
    )
    files_df = warc.write_archives(chunks_df, folder / "a b", file_bytes=500)
    loaded_df = warc.read_chunks(files_df, chunk_bytes=777)
    assert files_df.count() > 3 and files_df.agg(F.sum("n_records")).first()[0] == len(
        PAGES
    )

    payloads = defaultdict(bytes)
    for row in (
        loaded_df.filter("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        payloads[row.page_id] += row.data
        assert len(row.data) <= 777 and row.bytes_so_far == len(payloads[row.page_id])
        assert row.sha256_so_far == sha256(payloads[row.page_id]).hexdigest()
    assert payloads == {
        i: (html or "").encode() for i, _, html in PAGES if i not in REVISITS
    }

    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REVISITS else "response"
        digest = sha256(payload).hexdigest()
        expected[page_id, len(payload), digest, record_type, REVISITS.get(page_id)] += 1
    assert (
        Counter(row[:5] for row in warc.summarize_records(loaded_df).collect())
        == expected
    )


def test_unordered_chunks_can_be_written_after_sorting(spark, folder):
    pages_df = corpora.make_documents_df(spark, PAGES[:5], SCHEMA)
    unordered_df = warc.build_page_chunks(pages_df, chunk_bytes=1_000).orderBy(
        xxhash64("chunk_no")
    )
    files_df = warc.write_archives(warc.sort_chunks_by_record(unordered_df), folder)
    assert warc.summarize_records(warc.read_chunks(files_df)).count() == 5


def test_empty_input_writes_no_files(spark, folder):
    files_df = warc.write_archives(
        warc.build_page_chunks(corpora.make_documents_df(spark, [], SCHEMA)), folder
    )
    assert (
        files_df.collect()
        == warc.summarize_records(warc.read_chunks(files_df)).collect()
        == []
    )


def test_large_record_uses_bounded_memory():
    tracemalloc.start()
    archive = build_archive([b"z" * 65_536] * 1_000)
    *_, (_, n_bytes, _) = (
        (None, *progress)
        for _, *progress in read_records(gzip.open(io.BytesIO(archive)), 65_536)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 65_536_000 and peak_bytes < 3_000_000


def test_reads_records_from_third_party_writers():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 4\r\n"
    ((chunk, *_),) = read_records(io.BytesIO(record + b"\r\na: b\r\n\r\n"), 100)
    assert (chunk.record_type, chunk.record_id, chunk.data) == (
        "warcinfo",
        "urn:x",
        b"a: b",
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-6],
        lambda data: data[:40],
        lambda data: data.replace(b"ll", b"LL"),
    ],
)
def test_corrupted_archive_raises(damage):
    # The archive is corrupted on purpose.
    corrupted = damage(
        gzip.decompress(build_archive([b"he", b"llo"], sha256(b"hello").hexdigest()))
    )
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(corrupted), 2))
