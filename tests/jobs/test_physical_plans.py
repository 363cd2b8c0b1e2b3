"""Tests for column pruning, predicate pushdown and shuffle counts in the jobs' physical plans."""

import re

import pytest

from marketgraph.plans.catalog import JOBS
from tests.support.plans import get_query_plan
from tests.support.tables import stored_tables


@pytest.fixture
def plan(spark):
    data_dir = str(stored_tables("sf0.001"))
    return lambda job_name: get_query_plan(JOBS[job_name](spark, data_dir))


@pytest.mark.parametrize(
    "job_name, columns, pushed, n_shuffles",
    [
        ("user_edges", {"user_id", "product_id", "action_type"}, "In(action_type", 0),
        ("seller_edges", {"seller_id", "product_id"}, "IsNotNull(seller_id)", 1),
        (
            "approx_price_quantiles",
            {"product_cat", "action_type", "price"},
            "GreaterThan(price",
            1,
        ),
        (
            "hourly_action_counts",
            {"event_time", "action_type"},
            "IsNotNull(event_time)",
            2,
        ),
    ],
)
def test_column_pruning_pushdown_and_shuffle_count(
    plan, job_name, columns, pushed, n_shuffles
):
    plan_text = plan(job_name)
    assert (
        set(re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan_text)[1]))
        == columns
    )
    assert pushed in re.search("PushedFilters: (.*)", plan_text)[1]
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == n_shuffles


def test_recent_events_pushes_down_time_filter_and_avoids_full_sort(plan):
    plan_text = plan("recent_events")
    assert (
        "GreaterThanOrEqual(arrived_at" in plan_text
        and "TakeOrderedAndProject" in plan_text
    )


def test_feed_conformance_scans_once_and_broadcasts_only_bands(plan):
    plan_text = plan("feed_conformance")
    assert plan_text.count("feed_events.parquet") == 1
    assert (
        "BroadcastHashJoin LeftOuter BuildRight" in plan_text
        and "hashpartitioning" not in plan_text
    )


def test_graph_counts_prunes_label_columns(plan):
    plan_text = plan("graph_counts")
    assert not re.search(
        "ReadSchema: .*(user_city|product_cat|event_time)|Window", plan_text
    )
