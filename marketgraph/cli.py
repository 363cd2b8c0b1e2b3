"""The command line: run the live service, look at its panels, or run one ready-made job."""

import argparse
import inspect
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from threading import Event

from marketgraph.operators.dashboard import RECENT_LIMIT
from marketgraph.plans.catalog import AREAS, JOBS, get_area_jobs, get_summary
from marketgraph.session import get_session
from marketgraph.settings import LiveSettings, Pacing, Windowing
from marketgraph.storage.scratch import scratch_scope
from marketgraph.streaming.service import LiveService

# Options of `run` that are forwarded to the job, keyed by the job's parameter name.
_JOB_OPTIONS = {"output_dir": "--output", "cutoff": "--cutoff", "recent": "--recent"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's arguments."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_arguments: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for area in AREAS:
        print(get_summary(area))
        for name, job in get_area_jobs(area).items():
            print(f"  {name:{width}}  {get_summary(job)}")


def _describe_job(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[arguments.job]))


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(arguments, name))
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"marketgraph: {arguments.job} takes no {_JOB_OPTIONS[name]}")

    spark = get_session(arguments.master)
    with scratch_scope():
        result = job(spark, arguments.data, **options)
        if arguments.save:
            result.write.parquet(arguments.save)
        else:
            result.show(arguments.rows, truncate=False)


def _serve(arguments: argparse.Namespace) -> None:
    try:
        window_settings = Windowing(
            arguments.window, arguments.slide, arguments.lateness
        )
        trigger_args = arguments.files_per_batch, arguments.trigger, arguments.drain
        trigger_settings = Pacing(*trigger_args, arguments.max_file_age)
    except ValueError as error:
        raise SystemExit(f"marketgraph: {error}") from None
    paths = arguments.events, arguments.output, arguments.checkpoints
    settings = LiveSettings(
        *paths, window_settings, trigger_settings, arguments.keep_recent
    )
    service = LiveService(get_session(arguments.master), settings)
    with _stop_on_signal() as stop_event:
        service.run(stop_event)


def _show_panels(arguments: argparse.Namespace) -> None:
    settings = LiveSettings(
        arguments.events, arguments.output, recent_files=arguments.keep_recent
    )
    service = LiveService(get_session(arguments.master), settings)
    with _stop_on_signal() as stop_event:
        while True:
            for title, panel in service.panels(arguments.recent).items():
                print(title)
                panel.show(arguments.rows, truncate=False)
            if arguments.every is None or stop_event.wait(arguments.every):
                return


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, restoring the previous handlers on exit."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parse_job_name(text: str) -> str:
    if text not in JOBS:
        raise argparse.ArgumentTypeError(
            f"no job is called {text!r}; see `marketgraph list`"
        )
    return text


def _parse_utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    display_options = argparse.ArgumentParser(add_help=False)
    display_options.add_argument(
        "--rows", type=int, default=20, help="rows to print (default %(default)s)"
    )
    storage_options = argparse.ArgumentParser(add_help=False)
    storage_options.add_argument(
        "--events", required=True, help="folder in which JSON event files land"
    )
    storage_options.add_argument(
        "--output", required=True, help="folder of the counts and graph exports"
    )
    storage_options.add_argument(
        "--keep-recent", type=int, help="newest files that the service keeps"
    )

    parser = argparse.ArgumentParser(prog="marketgraph", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    describe = commands.add_parser(
        "describe", help="say what a job is for and what it returns"
    )
    describe.set_defaults(command=_describe_job)
    describe.add_argument("job", type=_parse_job_name)

    run = commands.add_parser(
        "run", parents=[spark_options, display_options], help="run one ready-made job"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job", type=_parse_job_name)
    run.add_argument("--data", required=True, help="folder of the stored tables")
    run.add_argument(
        "--output", dest="output_dir", help="folder to keep the job's own tables in"
    )
    run.add_argument(
        "--cutoff",
        type=_parse_utc_time,
        help="end of a model's training time, ISO 8601",
    )
    run.add_argument(
        "--recent", type=int, help=f"newest events to cover (default {RECENT_LIMIT})"
    )
    run.add_argument(
        "--save", help="new folder to write the result to, instead of printing it"
    )

    live = commands.add_parser(
        "live", parents=[spark_options, storage_options], help="run the live service"
    )
    live.set_defaults(command=_serve)
    live.add_argument(
        "--checkpoints", help="folder of the jobs' progress (default: in --output)"
    )
    live.add_argument(
        "--drain", action="store_true", help="end once the landed files are read"
    )
    live.add_argument(
        "--max-file-age", type=int, help="days after which files are passed over"
    )
    for option, default, help_text in (
        ("--window", Windowing.window_seconds, "length of a window in seconds"),
        (
            "--slide",
            Windowing.slide_seconds,
            "seconds from one window's start to the next",
        ),
        (
            "--lateness",
            Windowing.lateness_seconds,
            "seconds that a window waits for late events",
        ),
        (
            "--files-per-batch",
            Pacing.files_per_batch,
            "most files that one batch takes",
        ),
        ("--trigger", Pacing.trigger_seconds, "seconds from one batch to the next"),
    ):
        live.add_argument(
            option, type=int, default=default, help=f"{help_text} (default {default})"
        )

    panels = commands.add_parser(
        "panels",
        parents=[spark_options, storage_options, display_options],
        help="print the live service's dashboard",
    )
    panels.set_defaults(command=_show_panels)
    panels.add_argument(
        "--every", type=float, help="seconds between refreshes (default: once)"
    )
    panels.add_argument(
        "--recent", type=int, default=RECENT_LIMIT, help="newest files to cover"
    )
    return parser
