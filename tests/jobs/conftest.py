"""Pytest configuration for running the jobs against each test dataset.

A test selects its job with the ``job`` marker and receives the output as ``result`` or ``rows``.
Small tables leave most cores idle, so a module's jobs run concurrently.
"""

import pytest
from tests.support.tables import rows_of, stored_tables

DEFAULT_TABLES = ("awkward", "empty", "sf0.001")
MAX_CONCURRENT_JOBS = 5


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        default_datasets = getattr(metafunc.module, "TABLES", DEFAULT_TABLES)
        datasets = metafunc.config.getoption("tables") or default_datasets
        metafunc.parametrize("tables", datasets, indirect=True, scope="module")


def get_marked_job(item):
    return item.get_closest_marker("job").args[0]
