"""Run a predefined job on a stored corpus and print or save the result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketgraph.llm import jobs
from marketgraph.session import get_session
from marketgraph.storage.scratch import scratch_scope

Job = Callable[..., DataFrame]

JOBS = (
    jobs.predicted_languages,
    jobs.exact_copy_groups,
    jobs.near_duplicate_classes,
    jobs.repeats_removed,
    jobs.personal_data_spans,
    jobs.license_findings,
    jobs.piece_round_trips,
    jobs.packed_documents,
    jobs.archived_pages,
    jobs.nearest_embeddings,
)

# Maps each optional job parameter to its CLI flag and help text.
_JOB_OPTIONS = {
    "output_dir": ("--output", "folder to keep the job's own files in"),
    "tokenizer_dir": (
        "--tokenizers",
        "folder of the vocabularies (default: $TOKENIZER_DIR)",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="marketgraph.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        _add_job_options(
            subparsers.add_parser(job.__name__, help=inspect.getdoc(job)), job
        )
    _run_job(parser.parse_args(argv))


def run_as_script(job: Job, argv: Sequence[str] | None = None) -> None:
    """Run any function that takes a SparkSession and a data directory with the standard CLI."""
    parser = argparse.ArgumentParser()
    _add_job_options(parser, job)
    _run_job(parser.parse_args(argv))


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.description = inspect.getdoc(job)
    parser.set_defaults(job=job)
    parser.add_argument("--data", required=True, help="folder of the stored tables")
    parser.add_argument(
        "--save", help="new folder to write the result to, instead of printing it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default %(default)s)"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    for name, (flag, help_text) in _JOB_OPTIONS.items():
        if name in inspect.signature(job).parameters:
            parser.add_argument(flag, dest=name, help=help_text)


def _run_job(args: argparse.Namespace) -> None:
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    with scratch_scope():
        result_df = args.job(get_session(args.master), args.data, **job_kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.rows, truncate=False)
