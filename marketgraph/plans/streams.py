"""Additional streaming jobs, each run over a replay of the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.plans.sql_parts import (
    EDGES_CTE,
    FEED_CTE,
    IS_INTERACTION,
    IS_KNOWN_ACTION,
    LINES_CTE,
    HAS_VALID_PRICE,
    WINDOWED_CTE,
)
from marketgraph.sources import replay, tables
from marketgraph.sources.replay import ANY_ORDER, ARRIVAL_ORDER, EVENT_ORDER, Replay
from marketgraph.storage.scratch import resolve_output_folder
from marketgraph.streaming.conversions import LikeReminders, PurchaseAttribution
from marketgraph.streaming.counts import ClosedWindows, WindowUsers
from marketgraph.streaming.graphs import ComponentTracker, RecentGraph
from marketgraph.streaming.heavy_hitters import VertexHeavyHitters
from marketgraph.streaming.job import StreamJob
from marketgraph.streaming.screening import (
    EventDeduplicator,
    PriceBandAlerts,
    LateEventQuarantine,
)
from marketgraph.streaming.service import run_concurrently
from marketgraph.streaming.sessions import UserSessions
from marketgraph.streaming.surges import UserBurstAlerts, TrendingProducts
from marketgraph.streaming.totals import CategoryPurchases, EdgeTotals, ProductState


def _run_history_replay(
    job: StreamJob, data_dir: str, output_dir: str | None, order: tuple[str, ...]
) -> DataFrame:
    with replay.workspace(job.spark, output_dir) as work_dir:
        return job.run_replay(replay.history(work_dir, data_dir, order, job.columns))


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each window's action counts once, when the watermark closes the window.

    Unlike the live counts, a row of the archive never changes, so other jobs can read it
    incrementally. The last windows of the input are still open and not yet in it.
    """
    job = ClosedWindows(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)


def approx_window_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain approximate distinct user counts per action and sliding window.

    Each row has the exact ``n_events`` and the estimate ``approx_users``, typically within 1%.
    Many events from few users indicate automated traffic rather than demand.
    """
    job = WindowUsers(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)


def stream_burst_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag users with 20 or more events in a minute, a rate too high for human browsing.

    One row per user and sliding window. ``n_products`` distinguishes a crawler, which visits many
    products, from a client that is stuck on one page.
    """
    job = UserBurstAlerts(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)


def stream_trending_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each hour's top ten products by hour-over-hour increase in events.

    Each row has the product's hourly ``n_events``, its ``gain`` and its ``position``. Rankings for
    the current, incomplete hour are included.
    """
    job = TrendingProducts(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps of more than 30 minutes.

    One row per session, open or closed, with its start and end times and its counts of events,
    distinct products and purchases.
    """
    job = UserSessions(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)


def stream_view_purchase_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each purchase to the buyer's views of that product in the preceding hour.

    One row per purchase, with ``n_views`` and the first and last view timestamps, which show the
    time to conversion.
    """
    job = PurchaseAttribution(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)


def stream_unconverted_likes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a reminder for each like that does not convert to a purchase within 24 hours.

    One row per like, where ``due_at`` is the end of its conversion window. Likes whose window is
    still open remain pending.
    """
    job = LikeReminders(resolve_output_folder(spark, output_dir))
    reminders = _run_history_replay(job, data_dir, output_dir, EVENT_ORDER)
    job.compact()
    return reminders


def stream_category_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly purchases and revenue per category, updating past hours with late events.

    Revenue must be complete, so late events are never dropped. Returns the stored table; a purchase
    without a valid price counts towards ``achats`` but not ``revenue``.
    """
    job = CategoryPurchases(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, ARRIVAL_ORDER)


def stream_edge_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert weighted edges, with their first and last event times, into a cumulative table.

    Unlike the graph export, which covers one batch, this table holds the full graph. Each batch
    writes only the edges that it affects.
    """
    job = EdgeTotals(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, ARRIVAL_ORDER)


def stream_product_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each product's action counts and latest price, whatever order events arrive in.

    Returns the stored table. ``last_price`` goes by the time of the event, ``priced_at``, so a
    straggler cannot bring an old price back.
    """
    job = ProductState(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, ARRIVAL_ORDER)


def stream_recent_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a rolling graph of the edges seen in the last 24 hours.

    Returns the edges retained after the last batch, each with its ``last_seen`` timestamp.
    """
    job = RecentGraph(resolve_output_folder(spark, output_dir))
    _run_history_replay(job, data_dir, output_dir, ARRIVAL_ORDER)
    job.compact()
    return job.result()


def approx_heavy_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect users, products and sellers that appear in at least 0.5% of events, in fixed space.

    These heavy hitters are the hot keys that other jobs must handle. ``approx_events`` never
    overestimates, and underestimates by at most 0.1% of the vertex type's ``n_total``.
    """
    job = VertexHeavyHitters(resolve_output_folder(spark, output_dir))
    return _run_history_replay(job, data_dir, output_dir, ANY_ORDER)


def stream_component_merges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the stored snapshots' connected components and update them as events arrive.

    One row per connected vertex id, with its initial component, if any, and its current one. If
    the two differ, new events have merged its component with another.
    """
    job = ComponentTracker(resolve_output_folder(spark, output_dir))
    job.start_from(tables.snapshot_edges(spark, data_dir))
    return _run_history_replay(job, data_dir, output_dir, ANY_ORDER)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events and quarantine deliveries that lack an event time or are over a day late.

    Returns the deduplicated events. A duplicate is a delivery whose eight event fields all match
    those of an earlier one.
    """
    output = resolve_output_folder(spark, output_dir)
    deduplicator = EventDeduplicator(output / "first_sightings")
    quarantine = LateEventQuarantine(output / "set_aside")
    with replay.workspace(spark, output_dir) as work_dir:
        feed = replay.history(work_dir, data_dir, ARRIVAL_ORDER, quarantine.columns)
        with feed.sized():
            run_concurrently(
                dict.fromkeys([deduplicator, quarantine], feed.land()), feed.pacing
            )
    return deduplicator.result()


def stream_price_band_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each ingested event whose price is outside its category's price band.

    Each alert includes the file and line number for tracing the producer, and a ``side`` indicating
    whether the price is below or above the band.
    """
    job = PriceBandAlerts(
        resolve_output_folder(spark, output_dir), tables.price_bands(spark, data_dir)
    )
    with replay.workspace(spark, output_dir) as work_dir:
        return job.run_replay(
            Replay(work_dir, data_dir, "event_files", ANY_ORDER, job.columns)
        )


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {FEED_CTE}, {WINDOWED_CTE}
SELECT window_start, window_end, action_type, count(*) AS event_count
FROM windowed WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM feed)
GROUP BY ALL
"""

STREAM_BURST_USERS_SQL = f"""
WITH {FEED_CTE}, {WINDOWED_CTE}
SELECT user_id, window_start, count(*) AS n_events, count(DISTINCT product_id) AS n_products
FROM windowed WHERE user_id IS NOT NULL GROUP BY ALL HAVING n_events >= 20
"""

STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {FEED_CTE},
hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, product_id, count(*) AS n_events
    FROM feed WHERE {IS_KNOWN_ACTION} AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL),
gains AS (
    SELECT h.*, h.n_events - coalesce(p.n_events, 0) AS gain
    FROM hourly h LEFT JOIN hourly p
        ON p.product_id = h.product_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, product_id))::INT AS position,
    product_id, n_events, gain
FROM gains WHERE gain > 0 QUALIFY position <= 10
"""

STREAM_USER_SESSIONS_SQL = f"""
WITH {FEED_CTE},
marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 30 MINUTE AS after_pause
    FROM feed WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS n
    FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS n_events, count(DISTINCT product_id) AS n_products,
    count(*) FILTER (action_type = 'ACHAT') AS n_purchases
FROM numbered GROUP BY user_id, n
"""

STREAM_VIEW_PURCHASE_JOIN_SQL = f"""
WITH {FEED_CTE}, timed AS (SELECT * FROM feed WHERE {IS_INTERACTION} AND event_time IS NOT NULL)
SELECT p.delivery_id, p.user_id, p.product_id, count(v.event_time) AS n_views,
    min(v.event_time) AS first_view_at, max(v.event_time) AS last_view_at
FROM timed p LEFT JOIN timed v
    ON v.action_type = 'VUES' AND v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_time BETWEEN p.event_time - INTERVAL 1 HOUR AND p.event_time
WHERE p.action_type = 'ACHAT' GROUP BY ALL
"""

STREAM_UNCONVERTED_LIKES_SQL = f"""
WITH {FEED_CTE}
SELECT delivery_id, user_id, product_id, event_time + INTERVAL 24 HOUR AS due_at
FROM feed l
WHERE action_type = 'AIME' AND {IS_INTERACTION}
    AND due_at < (SELECT max(event_time) - INTERVAL 10 SECOND FROM feed)
    AND NOT EXISTS (
        SELECT 1 FROM feed p
        WHERE p.action_type = 'ACHAT' AND p.user_id = l.user_id AND p.product_id = l.product_id
            AND p.event_time BETWEEN l.event_time AND l.event_time + INTERVAL 24 HOUR)
"""

STREAM_CATEGORY_PURCHASES_SQL = f"""
WITH {FEED_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, product_cat, count(*) AS achats,
    coalesce(sum(price) FILTER ({HAS_VALID_PRICE}), 0) AS revenue
FROM feed WHERE action_type = 'ACHAT' AND event_time IS NOT NULL AND product_cat IS NOT NULL
GROUP BY ALL
"""

STREAM_EDGE_UPSERT_SQL = f"""
WITH {FEED_CTE}, {EDGES_CTE}
SELECT src, dst, relationship, if(relationship = 'PROPOSE', 1, count(*)) AS edge_count,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM supports GROUP BY src, dst, relationship
"""

STREAM_PRODUCT_STATE_SQL = f"""
WITH {FEED_CTE}
SELECT product_id,
    count(*) FILTER (action_type = 'VUES') AS n_views,
    count(*) FILTER (action_type = 'AIME') AS n_likes,
    count(*) FILTER (action_type = 'ACHAT') AS n_purchases,
    last(price ORDER BY event_time, delivery_id)
        FILTER ({HAS_VALID_PRICE} AND event_time IS NOT NULL) AS last_price,
    max(event_time) FILTER ({HAS_VALID_PRICE}) AS priced_at
FROM feed WHERE product_id IS NOT NULL GROUP BY product_id
"""

STREAM_RECENT_GRAPH_SQL = f"""
WITH {FEED_CTE}, {EDGES_CTE}
SELECT src, dst, relationship, max(event_time) AS last_seen FROM supports GROUP BY ALL
HAVING last_seen > (SELECT max(arrived_at) - INTERVAL 24 HOUR FROM feed)
"""

STREAM_DEDUP_EVENTS_SQL = f"""
WITH {FEED_CTE}
SELECT DISTINCT * EXCLUDE (delivery_id, arrived_at)
FROM feed WHERE arrived_at <= event_time + INTERVAL 24 HOUR
"""

STREAM_PRICE_BAND_ALERTS_SQL = f"""
WITH {LINES_CTE}
SELECT file_id, line_no, product_id, product_cat, price,
    if(price < min_price, 'below', 'above') AS side
FROM lines JOIN price_bands USING (product_cat)
WHERE isfinite(price) AND (price < min_price OR price > max_price)
"""
