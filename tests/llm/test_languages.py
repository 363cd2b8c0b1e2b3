"""Test language identification on held-out documents and segmentation of code-switched text."""

import random
from zlib import crc32

import pytest

from marketgraph.llm import jobs, languages
from marketgraph.llm.kernels import words
from tests.llm import corpora

SCHEMA = f"{corpora.SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = rng.choices(list(corpora.SYLLABLES), [20, 1, 1], k=500)
    rows = [
        (n, corpora.generate_text(rng, 60, lang), lang) for n, lang in enumerate(labels)
    ]
    invalid_rows = [(-1, None, "xx"), (-2, "", "xx"), (None, "unlabelled", None)]
    return languages.train(
        corpora.make_documents_df(spark, rows + invalid_rows, SCHEMA), sample_docs=90
    )


def test_segments_align_with_language_switches(model):
    rng = random.Random(1)
    n_correct = 0
    n_characters = 0
    for _ in range(50):
        runs = [
            (lang, corpora.generate_text(rng, 9, lang))
            for lang in rng.sample(["en", "de", "fr"], 3)
        ]
        labels = [lang for lang, run in runs for _ in run + " "]
        (prediction,) = model.judge([" ".join(run for _, run in runs)]).to_pylist()
        for segment in prediction["segments"]:
            n_correct += labels[segment["start"] : segment["end"]].count(
                segment["lang"]
            )
            n_characters += segment["end"] - segment["start"]
        assert prediction["score"] == pytest.approx(1 / 3, abs=0.06)
    assert n_correct / n_characters > 0.98


def test_unknown_word_inherits_language_from_context(model):
    texts = [
        f"{corpora.generate_text(random.Random(2), 5, lang)} жж"
        for lang in ("de", "fr")
    ]
    predictions = model.judge(texts).to_pylist()
    assert [
        segment["lang"] for pred in predictions for segment in pred["segments"]
    ] == ["de", "fr"]


def test_chunking_does_not_change_prediction(model, monkeypatch):
    rng = random.Random(4)
    text = "\n".join(
        corpora.generate_text(rng, 20, lang) for lang in rng.choices(["en", "fr"], k=60)
    )
    (expected,) = model.judge([text]).to_pylist()
    monkeypatch.setattr(words, "SECTION_CHARS", 300)
    assert model.judge([text]).to_pylist() == [
        {**expected, "score": pytest.approx(expected["score"])}
    ]


def test_long_line_is_fully_scored_with_bounded_memory(model, short_sections):
    rng = random.Random(5)
    line = f"{corpora.generate_text(rng, 8_000, 'fr')} {corpora.generate_text(rng, 12_000, 'de')}"
    (prediction,) = model.judge([line]).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "de",
        pytest.approx(0.6, abs=0.01),
    )
    assert corpora.measure_peak_bytes(model.judge, [line]) < 10 * len(line)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = corpora.make_edge_case_rows(30_000)
    actual = languages.identify_languages(
        corpora.make_documents_df(spark, rows), model
    ).collect()
    assert model.languages == ["de", "en", "fr"] and len(actual) == len(rows)
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == (0 < row.score <= 1) == has_letter
        assert has_letter or (row.lang_pred, row.score, row.segments) == ("und", 0, [])


def test_filter_drops_unidentified_documents(spark, model):
    rng = random.Random(3)
    english, german, french = (
        corpora.generate_text(rng, 30, lang) for lang in corpora.SYLLABLES
    )
    texts = [
        english,
        f"{german}\n{french}",
        f"{english} {german} {french}",
        "12 + 3",
        None,
    ]
    docs = corpora.make_documents_df(spark, list(enumerate(texts)))
    assert languages.filter_identified(docs, model).collect() == docs.collect()[:2]


def test_empty_tables(spark, model):
    untrained = languages.train(corpora.make_documents_df(spark, [], SCHEMA))
    docs = corpora.make_documents_df(spark, [(1, "some words"), (2, "123")])
    predictions = languages.identify_languages(docs, untrained).select(
        "lang_pred", "score"
    )
    assert predictions.collect() == [("und", 0)] * 2
    assert [
        row.doc_id for row in languages.filter_identified(docs, untrained).collect()
    ] == [1]
    assert (
        languages.identify_languages(
            corpora.make_documents_df(spark, []), model
        ).collect()
        == []
    )


def test_job_is_accurate_without_label_leakage(spark, tmp_path):
    docs = jobs.read(spark, corpora.get_stored_tables_dir())
    labels = dict(docs.select("doc_id", "lang").collect())
    held_out = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 4 == 2}
    predictions = sorted(
        jobs.predicted_languages(spark, corpora.get_stored_tables_dir()).collect()
    )
    assert {row.doc_id for row in predictions if row.held_out} == held_out
    n_correct = sum(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    )
    assert n_correct / len(held_out) > 0.97

    relabel_expr = "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", relabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        sorted(jobs.predicted_languages(spark, str(tmp_path)).collect()) == predictions
    )
