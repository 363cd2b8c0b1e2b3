"""Test that pattern-based spans match reference regexes and that the tagger adds only PII.

All names, numbers and secrets here are synthetic test data.
"""

import random
import re
from hashlib import sha256

import pytest

from marketgraph.llm import jobs, personal_data, personal_data_examples
from marketgraph.llm.kernels import words
from tests.llm import corpora


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card(text: str) -> bool:
    luhn_digits = "".join(
        str(int(d) * (1 + n % 2)) for n, d in enumerate(extract_digits(text)[::-1])
    )
    return (
        12 <= len(extract_digits(text)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.train(personal_data_examples.starter_examples(spark))


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(0)
    parts = [
        *"a_@@...-+ \n(😀é٣",
        "0",
        "00",
        "255",
        "256",
        "1.2",
        "+1 ",
        "x@y.z",
        "0000",
        "4242",
    ]
    fuzz_rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(4_000)]
    rows = corpora.make_edge_case_rows() + fuzz_rows
    actual = personal_data.find(
        corpora.make_documents_df(spark, rows), tagger
    ).collect()
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.spans} >= PATTERNS.keys()
    for row in actual:
        pattern_spans = [tuple(span) for span in row.spans if span.kind in PATTERNS]
        assert pattern_spans == reference_pii_spans(row.text or ""), row.text


def test_long_words_and_numbers_are_scanned_in_linear_time(tagger):
    texts = [
        "a" * 2_000_000 + " @",
        "7" * 2_000_000,
        "a@" * 300_000,
        "9" * 5_000 + ".1.1.1",
    ]
    assert not [
        span for spans in tagger.find(texts) for span in spans if span.kind in PATTERNS
    ]


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("Please ask Dr. Émile Varnok about it.", "Please ask Dr. <NAME> about it."),
        (
            "You can reach us on 202-555-0143 today.",
            "You can reach us on <TELEPHONE> today.",
        ),
        ("Write to kim at example dot org for more.", "Write to <MAILBOX> for more."),
        ("Mail zoë.7@mail.example.com, or not.", "Mail <MAILBOX>, or not."),
        ("They live at 12 Quillow Street in town.", "They live at <ADDRESS> in town."),
        ("The SSN 000-12-3456 was lost.", "The SSN <ACCOUNT> was lost."),
        (
            'Set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" now.',
            'Set token = "<SECRET>" now.',
        ),
        ("From a@b.example and 192.0.2.1", "From <EMAIL> and <IP>"),
        ("Order 1234567890123456 left on 2026-03-16 for New York.", None),
        ("Licensed under the Apache License, Version 2.0.", None),
        ("Junk " + "at " * 40 + "one.two " * 40 + "Ti.&&& And.*** Oren.### " * 9, None),
        ("We met at noon. The key was under the mat on the road.", None),
    ],
)
def test_redaction(tagger, text, redacted):
    assert tagger.redact([text]) == [redacted]


def test_precision_and_recall_on_held_out_lines(spark, tagger):
    held_out = personal_data_examples.starter_examples(spark, 1_500, seed=1).collect()
    expected, actual = set(), set()
    for row_index, (row, spans) in enumerate(
        zip(held_out, tagger.find([r.text for r in held_out]))
    ):
        regex_offsets = {
            n
            for _, start, end in reference_pii_spans(row.text)
            for n in range(start, end)
        }
        for positions, source_spans in ((expected, row.spans), (actual, spans)):
            span_offsets = {
                n for span in source_spans for n in range(span.start, span.end)
            }
            positions.update((row_index, n) for n in span_offsets - regex_offsets)
    assert (
        len(expected & actual) / len(actual) > 0.97
        and len(expected & actual) / len(expected) > 0.95
    )


def test_chunking_does_not_change_spans(spark, tagger, monkeypatch):
    lines = personal_data_examples.starter_examples(spark, 200, seed=2).collect()
    texts = ["a@b.example", "\n".join(row.text for row in lines), ""]
    expected = tagger.find(texts)
    monkeypatch.setattr(words, "SECTION_CHARS", 300)
    assert len(expected[1]) > 50 and tagger.find(texts) == expected


def test_finds_all_matches_in_long_line_with_bounded_memory(tagger, short_sections):
    line = (
        "4242 4242 4242 4242,+1 202 555 0143 " * 900
        + "kim@example.org,192.0.2.1," * 900
    )
    assert [
        span for span in tagger.find([line])[0] if span.kind in PATTERNS
    ] == reference_pii_spans(line)
    prose = corpora.generate_text(random.Random(0), 50_000)
    assert corpora.measure_peak_bytes(tagger.find, [prose]) < 5 * len(prose)


def test_redaction_preserves_documents_without_pii(spark, tagger):
    docs = corpora.make_documents_df(spark, corpora.make_edge_case_rows())
    assert personal_data.redact(docs, tagger).collect() == docs.collect()


def test_empty_tables(spark, tagger):
    untrained = personal_data.train(
        spark.createDataFrame([], personal_data_examples.SCHEMA)
    )
    assert untrained.redact(["Dr. Varnok has a@b.example"]) == [
        "Dr. Varnok has <EMAIL>"
    ]
    assert (
        personal_data.find(corpora.make_documents_df(spark, []), tagger).collect() == []
    )


def test_job_reports_pattern_matches_without_flagging_prose(spark):
    texts = corpora.load_stored_texts(spark)
    actual = jobs.personal_data_spans(spark, corpora.get_stored_tables_dir()).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
