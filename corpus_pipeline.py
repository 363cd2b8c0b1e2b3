"""Build a training packing plan from raw documents: filter, deduplicate, redact, pack.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, regardless of name, and all of them handle nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from marketgraph.llm import (
    exact_duplicates,
    jobs,
    languages,
    near_duplicates,
    personal_data,
)
from marketgraph.llm.cli import run_as_script
from marketgraph.llm.personal_data_examples import starter_examples
from marketgraph.llm.stages import run_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop unidentified documents.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a
    row from training.
    """
    return languages.filter_identified(docs, languages.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the lowest doc_id.

    Null text is treated as empty, and identical rows are reduced to one.
    """
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Rows with a null id are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    No rows are dropped. Null text stays null and keeps its original ``n_chars``.
    """
    redacted = personal_data.redact(docs, personal_data.train(starter_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text becomes one end token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the stored documents, passing data between stages as Parquet.

    If ``output_dir`` is set, every stage's output is retained there so a failed run can resume.
    """
    return run_stages(spark, sf_dir, STAGES, output_dir)


if __name__ == "__main__":
    run_as_script(run)
