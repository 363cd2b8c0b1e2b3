"""Test that a pipeline resumes from the failed stage and cleans up intermediate tables."""

import pytest

from marketgraph.llm import cli
from marketgraph.llm.stages import run_stages
from marketgraph.llm.steps import checkpoint_to_storage
from marketgraph.storage.scratch import get_application_folder


@pytest.fixture
def data_dir(spark, tmp_path):
    append_documents(spark, tmp_path, range(6))
    return str(tmp_path)


def append_documents(spark, data_dir, ids: range) -> None:
    columns = "id AS doc_id", "string(id % 2) AS text", "1 AS `meta.a``b`"
    docs = spark.range(ids.start, ids.stop).selectExpr(*columns)
    docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")


def make_drop_stage(doc_id: int, calls: list[int], fails: bool = False):
    def stage(spark, docs, data_dir):
        calls.append(doc_id)
        filtered = checkpoint_to_storage(docs).filter(f"doc_id != {doc_id}")
        return (
            filtered.filter("assert_true(doc_id < 0, 'broken') IS NULL")
            if fails
            else filtered
        )

    return f"without_{doc_id}", stage


def collect_doc_ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.collect())


def test_reruns_only_incomplete_or_stale_stages(spark, data_dir):
    calls, output_dir = [], f"{data_dir}/output"
    stages = [make_drop_stage(0, calls), make_drop_stage(1, calls)]
    with pytest.raises(Exception, match="broken"):
        run_stages(
            spark,
            data_dir,
            [stages[0], make_drop_stage(1, calls, fails=True)],
            output_dir,
        )
    for _ in range(2):
        assert collect_doc_ids(run_stages(spark, data_dir, stages, output_dir)) == [
            2,
            3,
            4,
            5,
        ]
        assert calls == [0, 1, 1]

    append_documents(spark, data_dir, range(6, 7))
    assert collect_doc_ids(run_stages(spark, data_dir, stages, output_dir)) == [
        2,
        3,
        4,
        5,
        6,
    ]
    assert calls == [0, 1, 1, 0, 1]


def test_retains_only_final_table_without_output_dir(spark, data_dir):
    existing_tables = set(get_application_folder(spark).names())
    docs = run_stages(
        spark, data_dir, [make_drop_stage(doc_id, []) for doc_id in range(3)]
    )
    assert collect_doc_ids(docs) == [3, 4, 5] and docs.columns == [
        "doc_id",
        "text",
        "meta.a`b",
    ]
    assert len(set(get_application_folder(spark).names()) - existing_tables) == 1


def test_cli_saves_job_output(spark, data_dir, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    cli.main(["exact_copy_groups", "--data", data_dir, "--save", f"{data_dir}/groups"])
    assert collect_doc_ids(spark.read.parquet(f"{data_dir}/groups").filter("kept")) == [
        0,
        1,
    ]
