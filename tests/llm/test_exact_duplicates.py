"""Test exact deduplication against a dict-based reference, including hash collisions."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import substring

from marketgraph.llm import exact_duplicates
from tests.llm import corpora


def reference_duplicate_groups(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = -len(text or ""), doc_id is None, doc_id or 0
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((sort_key, doc_id))
    expected = Counter()
    for content, members in groups.items():
        ids = [doc_id for _, doc_id in sorted(members, key=lambda member: member[0])]
        digest = sha256(content.encode()).hexdigest()
        expected.update(
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        )
    return expected


def make_rows_with_duplicates() -> list[tuple]:
    rng = random.Random(0)
    texts = [corpora.generate_text(rng, 5) for _ in range(60)]
    sampled = (
        rng.choices(texts, k=200)
        + [texts[0]] * 400
        + ["😀😀 a", "😀😀a\t", "😀😀a\xa0"]
    )
    variants = [
        text.replace(" ", rng.choice(["", " ", "\r\n", "\v"])) for text in sampled
    ]
    rows = [*enumerate(variants, 100), (None, texts[1]), *corpora.make_edge_case_rows()]
    rng.shuffle(rows)
    return rows


def test_duplicate_groups_match_reference(spark, nothing_is_broadcast):
    rows = make_rows_with_duplicates()
    actual = exact_duplicates.find_duplicate_groups(
        corpora.make_documents_df(spark, rows), salts=2
    ).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_groups(rows)


def test_hash_collisions_do_not_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates, "_digest_of", lambda text: substring(text, 1, 1)
    )
    rows = make_rows_with_duplicates()
    actual = exact_duplicates.find_duplicate_groups(
        corpora.make_documents_df(spark, rows)
    ).collect()
    expected = reference_duplicate_groups(rows).elements()
    assert Counter(row[:4] for row in actual) == Counter(row[:4] for row in expected)


def test_deduplication_preserves_all_columns(spark):
    rows = make_rows_with_duplicates()
    docs = corpora.make_documents_df(spark, rows)
    deduplicated = exact_duplicates.drop_exact_duplicates(docs)
    actual = deduplicated.collect()
    assert deduplicated.columns == docs.columns
    assert set(actual) <= set(docs.collect())
    expected_ids = (
        doc_id
        for doc_id, _, _, is_kept, _ in reference_duplicate_groups(rows)
        if is_kept
    )
    assert Counter(row.doc_id for row in actual) == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_duplicates.find_duplicate_groups(
            corpora.make_documents_df(spark, [])
        ).collect()
        == []
    )
