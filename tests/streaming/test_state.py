"""Jobs retain state across batches only as long as needed, and batch replays are idempotent."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketgraph.storage import versions
from marketgraph.streaming.conversions import LikeReminders, PurchaseAttribution
from marketgraph.streaming.counts import ActionCounts, ClosedWindows, WindowUsers
from marketgraph.streaming.graphs import ComponentTracker, RecentGraph
from marketgraph.streaming.heavy_hitters import VertexHeavyHitters
from marketgraph.streaming.screening import EventDeduplicator, LateEventQuarantine
from marketgraph.streaming.sessions import UserSessions
from marketgraph.streaming.surges import UserBurstAlerts, TrendingProducts
from marketgraph.streaming.totals import CategoryPurchases, EdgeTotals, ProductState
from tests.support.feeds import ONE_FILE_PER_BATCH, delete_last_commit
from tests.support.marketplace import START, at, make_event
from tests.support.tables import assert_same_rows, rows_of

HOUR, DAY, TICK = 3_600, 86_400, 1e-6


@pytest.fixture
def only_batches_with_input(spark):
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


@pytest.mark.parametrize(
    "kind",
    [
        *(ActionCounts, ClosedWindows, CategoryPurchases, EdgeTotals),
        *(ProductState, EventDeduplicator, UserSessions, RecentGraph, ComponentTracker),
    ],
)
def test_batch_replay_is_idempotent(feed, folder, only_batches_with_input, kind):
    feed.land(make_event(0, "ACHAT"), make_event(100, "ACHAT"))
    feed.land(make_event(100, "ACHAT"), make_event(3_000, "ACHAT"))
    job = kind(folder / "job")
    expected = feed.run(job)
    delete_last_commit(job)
    assert expected
    assert_same_rows(feed.run(kind(folder / "job")), expected)


@pytest.mark.parametrize(
    "kind, n_rows",
    [(ActionCounts, 2), (ClosedWindows, 2), (WindowUsers, 2), (EventDeduplicator, 1)],
)
def test_pre_epoch_event_is_not_dropped_as_late(feed, folder, kind, n_rows):
    feed.land(make_event((datetime(1969, 7, 20, 20, 17) - START).total_seconds()))
    feed.land(make_event(0))
    timestamps = [
        row[0] for row in feed.run(kind(folder / "job")) if row[0].year == 1969
    ]
    assert len(timestamps) == n_rows and max(timestamps) == datetime(
        1969, 7, 20, 20, 17
    )


@pytest.mark.parametrize(
    "kind", [ComponentTracker, RecentGraph, LikeReminders, EdgeTotals, ProductState]
)
def test_small_batches_update_large_state_incrementally(
    feed, folder, monkeypatch, kind
):
    def make_likes(ids):
        return [
            make_event(0, "AIME", user_id=f"usr_{n}", product_id=f"prod_{n}")
            for n in ids
        ]

    monkeypatch.setattr(versions, "MAX_VERSIONS", 3)
    job = kind(folder / "job")
    feed.land(*make_likes(range(5_000, 8_000)))
    feed.run(job)
    initial_files = set(Path(job.folder.path).rglob("*.parquet"))
    for start in (30, 20, 10):
        feed.land(*make_likes(range(start, start + 10)))
    feed.run(job)
    new_files = set(Path(job.folder.path).rglob("*.parquet")) - initial_files
    assert 30 <= sum(pq.read_metadata(file).num_rows for file in new_files) < 200


def test_journal_compaction_preserves_reminders(feed, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_VERSIONS", 2)
    feed.land(*(make_event(0, "AIME", product_id=f"prod_{n}") for n in range(3)))
    for hours, product in (
        (1, "prod_0"),
        (2, "prod_9"),
        (3, "prod_2"),
        (25, "prod_1"),
        (50, "x"),
    ):
        feed.land(make_event(hours * HOUR, "ACHAT", product_id=product))
    assert feed.run(LikeReminders(folder / "job")) == [(1, "usr_1", "prod_1", at(DAY))]


@pytest.mark.parametrize("kind", [UserSessions, PurchaseAttribution, LikeReminders])
def test_late_events_go_to_side_table_without_changing_results(feed, folder, kind):
    feed.land(make_event(0), make_event(20, "ACHAT"), make_event(2 * DAY))
    job = kind(folder / "job")
    expected = feed.run(job)
    feed.land(make_event(10, "AIME"), make_event(15, "ACHAT", product_id="prod_2"))
    assert_same_rows(feed.run(job), expected)
    assert sorted(row.event_time for row in rows_of(job.stragglers())) == [
        at(10),
        at(15),
    ]


def test_session_gap_is_inclusive(feed, folder):
    feed.land(make_event(0), make_event(1_800, user_id="usr_2"))
    feed.land(make_event(1_800, "ACHAT"), make_event(3_600 + TICK, product_id=None))
    feed.land(make_event(DAY, user_id=None))
    job = UserSessions(folder / "job")
    expected = [
        ("usr_1", at(0), at(1_800), 2, 1, 1),
        ("usr_1", at(3_600 + TICK), at(3_600 + TICK), 1, 0, 0),
        ("usr_2", at(1_800), at(1_800), 1, 1, 0),
    ]
    assert_same_rows(feed.run(job), expected)
    assert job.state().isEmpty()


def test_attribution_includes_same_timestamp_view_from_later_batch(feed, folder):
    feed.land(
        make_event(-TICK), make_event(0), make_event(HOUR, "ACHAT", delivery_id=9)
    )
    feed.land(make_event(HOUR, delivery_id=5), make_event(DAY, product_id="prod_2"))
    job = PurchaseAttribution(folder / "job")
    assert feed.run(job) == [(9, "usr_1", "prod_1", 2, at(0), at(HOUR))]
    assert [row.product_id for row in rows_of(job.state())] == ["prod_2"]


def test_purchase_by_deadline_cancels_like_reminder(feed, folder):
    feed.land(
        make_event(0, "AIME"),
        make_event(0, "AIME", product_id="prod_2"),
        make_event(DAY),
    )
    feed.land(
        make_event(DAY, "ACHAT"),
        make_event(DAY + TICK, "ACHAT", product_id="prod_2"),
        make_event(DAY + 10),
    )
    job = LikeReminders(folder / "job")
    assert feed.run(job) == []
    feed.land(make_event(DAY + 11))
    assert feed.run(job) == [(1, "usr_1", "prod_2", at(DAY))]
    assert job.state().isEmpty()


def test_burst_across_batches_alerts_once(feed, folder):
    feed.land(make_event(1), make_event(2, product_id="prod_2"))
    feed.land(make_event(31), make_event(500, user_id="usr_2"))
    feed.land(*[make_event(3)] * 3)
    job = UserBurstAlerts(folder / "job", min_events=3)
    assert feed.run(job) == [("usr_1", at(0), 3, 2)]
    assert {row.user_id for row in rows_of(job.state())} == {"usr_2"}


def test_closed_hour_is_retained_as_baseline_for_next_hour(feed, folder):
    feed.land(make_event(0), make_event(HOUR + 20))
    feed.land(*[make_event(HOUR + 30)] * 3, *[make_event(2 * HOUR + 20)] * 9)
    job = TrendingProducts(folder / "job")
    gains = {row.hour_start: (row.n_events, row.gain) for row in feed.run(job)}
    assert gains == {at(0): (1, 1), at(HOUR): (4, 3), at(2 * HOUR): (9, 5)}
    assert {row.hour_start for row in rows_of(job.state())} == {at(HOUR), at(2 * HOUR)}


def test_future_dated_event_does_not_evict_deduplication_state(feed, folder):
    future_event = make_event(30 * DAY, arrived_at=at(1))
    feed.land(make_event(0), future_event, make_event(None))
    feed.land(make_event(DAY, user_id="usr_2"))
    feed.land(
        make_event(0, arrived_at=at(DAY)), make_event(0, "AIME", arrived_at=at(DAY))
    )
    feed.land(
        make_event(5, arrived_at=at(9 * DAY)),
        {**future_event, "arrived_at": at(9 * DAY)},
    )
    event_times = [
        row.event_time for row in feed.run(EventDeduplicator(folder / "first"))
    ]
    assert sorted(event_times) == [at(0), at(0), at(DAY), at(30 * DAY)]
    assert {
        row.event_time for row in feed.run(LateEventQuarantine(folder / "aside"))
    } == {None, at(5)}


def test_event_is_evicted_once_its_duplicates_would_be_quarantined(feed, folder):
    feed.land(make_event(0), make_event(HOUR), make_event(DAY + 60))
    query = EventDeduplicator(folder / "job").start(feed.stream(), ONE_FILE_PER_BATCH)
    query.awaitTermination()
    assert [
        batch.stateOperators[0].numRowsRemoved for batch in query.recentProgress
    ] == [0, 1]


def test_edges_expire_by_arrival_time(feed, folder):
    feed.land(make_event(0, "AIME"), make_event(10))
    feed.land(make_event(5, arrived_at=at(DAY)))
    expected = [
        ("usr_1", "prod_1", "VUES", at(10)),
        ("sel_1", "prod_1", "PROPOSE", at(10)),
    ]
    assert_same_rows(feed.run(RecentGraph(folder / "job")), expected)


def test_heavy_hitter_state_stays_bounded_at_high_cardinality(feed, folder):
    for batch in range(3):
        feed.land(
            *(make_event(user_id=f"usr_{batch}_{n}") for n in range(300)),
            *[make_event()] * 100,
        )
    job = VertexHeavyHitters(folder / "job", share=0.2, counters=20)
    assert [row for row in feed.run(job) if row.type == "User"] == [
        ("User", "usr_1", 1_200, 300)
    ]
    assert job.state().count() <= 3 * 20
