"""Registry of the predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from marketgraph.plans import (
    baskets,
    counts,
    dashboard,
    feed,
    graph,
    live,
    models,
    network,
    sales,
    snapshots,
    streams,
)

AREAS = (
    live,
    counts,
    feed,
    dashboard,
    graph,
    snapshots,
    streams,
    sales,
    baskets,
    network,
    models,
)

Job = Callable[..., DataFrame]


def get_area_jobs(area: ModuleType) -> dict[str, Job]:
    """Return the jobs (public functions) defined by a module in :data:`AREAS`, keyed by name."""
    return {
        name: member
        for name, member in vars(area).items()
        if inspect.isfunction(member)
        and member.__module__ == area.__name__
        and name[0] != "_"
    }


JOBS = {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def get_summary(area_or_job: ModuleType | Job) -> str:
    """Return the first docstring line of an area or job."""
    return inspect.getdoc(area_or_job).partition("\n")[0]


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference SQL query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
