"""Windowed counts over the event history, and audits of late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketgraph.functions.times import HOUR
from marketgraph.operators import arrivals, lateness, windows
from marketgraph.plans.sql_parts import FEED_CTE, IS_KNOWN_ACTION, WINDOWED_CTE
from marketgraph.settings import Pacing, Windowing
from marketgraph.sources.tables import feed_events
from marketgraph.storage.scratch import materialize, resolve_output_folder


def backfill_action_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and store the sliding-window action counts, late events included.

    Returns the stored table, with an ``event_count`` per window and action. Windows that the
    history covers replace their earlier rows and all others stay, so the job is safe to repeat.
    """
    table_folder = resolve_output_folder(spark, output_dir) / "backfilled_counts"
    return windows.backfill(feed_events(spark, data_dir), table_folder)


def hourly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each action in one-hour windows sliding every 30 minutes, to show intraday trends.

    The output schema matches ``backfill_action_counts``.
    """
    return windows.action_counts(
        feed_events(spark, data_dir), Windowing(HOUR, HOUR // 2)
    )


def action_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows where an action's count exceeds three times its mean over the previous hour.

    Spikes may indicate traffic surges or attacks. Each row has the window's ``event_count`` (at
    least ten) and its ``baseline``, the mean count over the comparison windows.
    """
    return windows.detect_action_spikes(feed_events(spark, data_dir))


def action_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the per-trigger changelog of the live counts.

    Each row is the ``event_count`` of a window and action after a trigger that increased it. This
    gives a point-in-time view of the counts available to the dashboard.
    """
    return lateness.build_changelog(
        lateness.count_arrivals_by_trigger(feed_events(spark, data_dir))
    )


def late_window_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the stored live counts for events that arrived after their window closed.

    Pass the output folder of a stopped live service to repair its table. If the table is missing
    or empty, the live counts are first reconstructed from the arrival times.
    """
    trigger_counts = lateness.count_arrivals_by_trigger(feed_events(spark, data_dir))
    counts = materialize(lateness.count_live_and_late_events(trigger_counts))
    table = windows.live_counts_table(
        resolve_output_folder(spark, output_dir) / "action_counts"
    )
    if table.current().isEmpty():
        live_counts = counts.filter(col("live_count") > 0)
        table.upsert(live_counts.withColumnRenamed("live_count", "event_count"))
    return lateness.repair_counts(table, counts)


def lateness_bound_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the live counts would drop with watermark delays from zero to one day.

    One row per delay: events dropped from at least one window, events dropped from all their
    windows, and the resulting undercounts. A longer delay drops fewer events but keeps windows
    open longer.

    The simulated watermark is based on all earlier five-second triggers. Spark's watermark lags by
    one more batch, so a live job with no backlog drops slightly fewer events.
    """
    return lateness.count_dropped_by_bound(
        lateness.count_arrivals_by_trigger(feed_events(spark, data_dir))
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival lag statistics for tuning the watermark delay.

    Each row counts the hour's events, those timestamped after their arrival and those later than
    the delay allows, and gives the exact median, 99th percentile and maximum lag in seconds.
    """
    return arrivals.compute_lag_profile(feed_events(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps longer than five minutes and count the events delayed by each.

    ``n_held_back`` counts events that occurred during the gap but arrived after it. A nonzero count
    indicates an outage; zero indicates an idle period.
    """
    return arrivals.detect_outages(feed_events(spark, data_dir))


def landing_backlog(
    spark: SparkSession, data_dir: str, pacing: Pacing = Pacing()
) -> DataFrame:
    """Compute the hourly file backlog and wait time, at ten files per trigger by default.

    A high ``max_wait_seconds`` means the live service needs more files per batch.
    """
    return arrivals.compute_backlog(feed_events(spark, data_dir), pacing)


BACKFILL_ACTION_COUNTS_SQL = f"""
WITH {FEED_CTE}, {WINDOWED_CTE}
SELECT window_start, window_end, action_type, count(*) AS event_count FROM windowed GROUP BY ALL
"""

HOURLY_ACTION_COUNTS_SQL = f"""
WITH {FEED_CTE}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, action_type,
    count(*) AS event_count
FROM (
    SELECT action_type, time_bucket(INTERVAL 30 MINUTE, event_time)
        - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
    FROM feed WHERE event_time IS NOT NULL)
GROUP BY ALL
"""

ACTION_SPIKES_SQL = f"""
WITH {FEED_CTE}, {WINDOWED_CTE},
counts AS (
    SELECT window_start, action_type, count(*) AS event_count
    FROM windowed WHERE {IS_KNOWN_ACTION} GROUP BY ALL),
compared AS (
    SELECT *, coalesce(sum(event_count) OVER (
        PARTITION BY action_type ORDER BY window_start
        RANGE BETWEEN INTERVAL 3630 SECOND PRECEDING AND INTERVAL 60 SECOND PRECEDING
    ), 0) AS earlier
    FROM counts)
SELECT window_start, action_type, event_count, earlier / 120 AS baseline
FROM compared WHERE event_count >= 10 AND event_count * 120 > earlier * 3
"""

_ADMITTED = f"""{FEED_CTE}, {WINDOWED_CTE},
triggered AS (SELECT *, time_bucket(INTERVAL 5 SECOND, arrived_at) AS trigger_start FROM windowed),
watermarks AS (
    SELECT trigger_start, max(max(event_time)) OVER (
        ORDER BY trigger_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 10 SECOND AS watermark
    FROM triggered GROUP BY trigger_start),
admitted AS (
    SELECT *, coalesce(window_end <= watermark, false) AS late
    FROM triggered JOIN watermarks USING (trigger_start))"""

ACTION_COUNT_CHANGELOG_SQL = f"""
WITH {_ADMITTED}
SELECT trigger_start, window_start, action_type,
    (sum(count(*)) OVER (PARTITION BY window_start, action_type ORDER BY trigger_start))::BIGINT
        AS event_count
FROM admitted WHERE NOT late GROUP BY trigger_start, window_start, action_type
"""

LATE_WINDOW_REPAIR_SQL = f"""
WITH {_ADMITTED}
SELECT window_start, action_type, count(*) FILTER (NOT late) AS live_count,
    count(*) FILTER (late) AS late_count, count(*) AS repaired_count
FROM admitted GROUP BY ALL HAVING late_count > 0
"""

LATENESS_BOUND_OPTIONS_SQL = f"""
WITH {_ADMITTED},
bounds AS (SELECT unnest([0, 10, 30, 60, 300, 3600, 86400]) AS lateness_seconds)
SELECT lateness_seconds, count(DISTINCT delivery_id) AS n_missed_events,
    n_missed_events / greatest((SELECT count(event_time) FROM feed), 1) AS missed_share,
    count(delivery_id) - n_missed_events AS n_lost_events, count(delivery_id) AS n_missed_entries,
    count(DISTINCT (window_start, action_type)) FILTER (window_start IS NOT NULL) AS n_low_counts
FROM bounds LEFT JOIN admitted
    ON epoch_us(watermark) - epoch_us(window_end) >= (lateness_seconds - 10) * 1000000::BIGINT
GROUP BY lateness_seconds
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {FEED_CTE},
lags AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
        (epoch_us(arrived_at) - epoch_us(event_time)) / 1000000 AS lag
    FROM feed WHERE event_time IS NOT NULL),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY lag) AS reached,
        count(*) OVER (PARTITION BY hour_start) AS n
    FROM lags)
SELECT hour_start, count(*) AS n_events, count(*) FILTER (lag < 0) AS n_early,
    count(*) FILTER (lag > 10) AS n_over_bound,
    min(lag) FILTER (reached * 100 >= n * 50) AS p50_lag,
    min(lag) FILTER (reached * 100 >= n * 99) AS p99_lag, max(lag) AS max_lag
FROM ranked GROUP BY hour_start
"""

FEED_OUTAGES_SQL = f"""
WITH {FEED_CTE},
gaps AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS gap_start, arrived_at AS gap_end
    FROM feed QUALIFY gap_end > gap_start + INTERVAL 5 MINUTE)
SELECT gap_start, gap_end, count(*) FILTER (arrived_at >= gap_end) AS n_held_back
FROM gaps LEFT JOIN feed ON event_time > gap_start AND event_time < gap_end
GROUP BY ALL
"""

LANDING_BACKLOG_SQL = f"""
WITH {FEED_CTE},
triggers AS (
    SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS start, count(*) AS n
    FROM feed GROUP BY ALL),
levels AS (
    SELECT *, sum(n) OVER (ORDER BY start) - n - 10 * (epoch_us(start) // 5000000) AS surplus
    FROM triggers),
queues AS (SELECT *, n + surplus - min(surplus) OVER (ORDER BY start) AS queue FROM levels)
SELECT date_trunc('hour', start) AS hour_start, sum(n)::BIGINT AS n_files,
    max(queue)::BIGINT AS peak_queue, (peak_queue - 1) // 10 * 5 AS max_wait_seconds
FROM queues GROUP BY hour_start
"""
