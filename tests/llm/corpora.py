"""Small synthetic text corpora, including edge-case rows that every operator must handle."""

import os
import random
import tracemalloc

import pytest

from tests.support import tables

SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th he an in er on re ed nd ing tion ly".split(),
    "de": "sch ung keit ein ch ü ö ß ver ge zu pf".split(),
    "fr": "é è eau oi que ment ç elle eux ou ai tre".split(),
}

# Synthetic texts that are null, empty, blank, in non-Latin scripts, or full of unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "12345 !!!",
    "\x00\x01\x1c\x85\xa0 ​﻿￿",
    "  two  blanks ▁marked▁▁ and trailing  ",
    "é İ ẞ ΟΔΟΣ ﬁ ① Ｆｕｌｌ ㍿ J̌",
    "日本語のテキスト、空白なし。한국어 😀👩‍👩‍👧 𝔘𝔫𝔦 \U0010ffff",
    "it's <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> </s> <unk> <0x41> don'T...,",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row digest content group payload salt rank size slab start end length piece ids offsets "
    "spans score notices kept class_id count fields _key_hash"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "de")
    return " ".join(words)


def make_edge_case_rows(long_line_words: int = 100_000) -> list[tuple]:
    """Return rows with the edge-case texts, a very long line and word, a duplicate and a null id."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, long_line_words),
        "ab" * (long_line_words // 10),
        generate_text(rng, 40),
    ]
    rows = list(enumerate(texts, -3))
    return [*rows, rows[-1], (None, generate_text(rng, 30))]


def make_documents_df(spark, rows, schema: str = SCHEMA):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def measure_peak_bytes(func, *args) -> int:
    """Return a call's peak memory usage, after a warm-up call populates its tables and caches."""
    func(*args)
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_stored_tables_dir() -> str:
    return str(tables.stored_tables("sf0.01"))


def load_stored_texts(spark) -> dict[int, str]:
    df = spark.read.parquet(f"{get_stored_tables_dir()}/documents.parquet").select(
        "doc_id", "text"
    )
    return {doc_id: text or "" for doc_id, text in df.collect()}


def vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
