"""Test that each pipeline stage is applied and that clean documents pass through unchanged."""

import random

import corpus_pipeline
from marketgraph.llm import jobs
from marketgraph.llm.steps import checkpoint_to_storage
from tests.llm import corpora

SCHEMA = f"{corpora.SCHEMA}, lang string, source string, n_chars long"


def test_stages_filter_redact_and_pack(spark):
    corpora.vocabulary(jobs.PACKING_TOKENIZER)
    rng = random.Random(0)
    langs = list(corpora.SYLLABLES) * 10
    clean_rows = [
        (n, corpora.generate_text(rng, 200, lang), lang) for n, lang in enumerate(langs)
    ]
    prefix = corpora.generate_text(rng, 50)
    edge_case_rows = [
        (100, None, "en"),
        (101, "12 34 !!!", None),
        (102, clean_rows[0][1], "en"),
        clean_rows[1],
        (103, corpora.apply_random_edits(rng, clean_rows[2][1], 1), "fr"),
        # The email address is synthetic.
        (104, f"{prefix} kim@example.org", None),
        (105, corpora.generate_text(rng, 20_000), "en"),
        (None, corpora.generate_text(rng, 40), "en"),
    ]
    rows = [(*row, None, row[1] and len(row[1])) for row in clean_rows + edge_case_rows]
    docs = corpora.make_documents_df(spark, rows, SCHEMA)

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in cleaning_stages:
        docs = checkpoint_to_storage(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert row_counts == [len(rows) - n_dropped for n_dropped in (2, 4, 5, 5)]

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [rows_by_id[row[0]][:3] for row in clean_rows] == clean_rows
    assert (rows_by_id[104].text, rows_by_id[104].n_chars) == (
        f"{prefix} <EMAIL>",
        len(prefix) + 8,
    )
    assert {row.doc_id for row in pack(spark, docs, "").collect()} == {
        *range(30),
        104,
        105,
        None,
    }


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    corpora.vocabulary(jobs.PACKING_TOKENIZER)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
