"""Landing file ingestion and data quality checks for the feed."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import quality
from marketgraph.operators.archive import FileArchive
from marketgraph.operators.ingest import EventHistory, LoadedFiles
from marketgraph.plans.sql_parts import FEED_CTE, IS_KNOWN_ACTION, LINES_CTE
from marketgraph.sources.tables import (
    event_files,
    feed_events,
    price_bands,
    read_for_parsing,
)
from marketgraph.storage.scratch import resolve_output_folder
from marketgraph.storage.versions import publish_tables


def ingest_event_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landing files into a typed table and a quarantine table, and return the rows of both.

    One row per non-blank line, keyed by ``file_id`` and ``line_no``. Ingested files are tracked to
    make the job idempotent. The quarantine table keeps the raw text of ``malformed`` lines.
    """
    loaded_files = LoadedFiles(
        resolve_output_folder(spark, output_dir) / "loaded_files"
    )
    loaded_files.load(read_for_parsing(spark, data_dir, "event_files"))
    return loaded_files.lines()


def merge_new_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new events from the landing files into the history and return daily counts.

    Producers resend events, so incoming events are deduplicated against the history on all event
    fields. Each row gives a day's pre-merge, incoming, inserted and post-merge counts.
    """
    history = EventHistory(resolve_output_folder(spark, output_dir) / "history")
    history.start_from(feed_events(spark, data_dir))
    return history.merge(read_for_parsing(spark, data_dir, "event_files"))


def split_valid_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the history into clean and quarantine tables, and return the rejection reasons.

    A valid event has a timestamp, well-formed ids, a known action and category, and a price within
    its band. ``reason`` names the first of these fields that fails validation.
    """
    valid_events, invalid_events = quality.split_valid(
        feed_events(spark, data_dir), price_bands(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output_dir) / "validated"
    published_tables = publish_tables(
        folder, {"clean": valid_events, "quarantine": invalid_events}
    )
    return published_tables["quarantine"].select("delivery_id", "reason")


def salvage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined events that pass validation once their formatting is normalized.

    Returns full delivery records with corrected values and the original rejection ``reason``.
    """
    return quality.repair_invalid_events(
        feed_events(spark, data_dir), price_bands(spark, data_dir)
    )


def feed_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values for each event field.

    One row per field. Applies the rules of ``split_valid_events`` to each field independently, to
    show which fields producers populate incorrectly.
    """
    return quality.count_rule_violations(
        feed_events(spark, data_dir), price_bands(spark, data_dir)
    )


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's action distribution with the expected distribution.

    One row per ``action_type``. Distribution drift or a frequent unknown action is an early sign of
    a faulty producer.
    """
    return quality.compute_action_distribution(feed_events(spark, data_dir))


def archive_landing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write JSON landing files to a verified daily archive and return its manifest.

    The latest 100 files are excluded because the dashboard still reads them. Each row gives a
    file's size and SHA-256 as read back from the archive, and marks the source file as safe to
    delete. This job does not delete source files.
    """
    archive = FileArchive(resolve_output_folder(spark, output_dir) / "archive")
    archive.add(event_files(spark, data_dir))
    return archive.manifest()


INGEST_EVENT_FILES_SQL = f"WITH {LINES_CTE} SELECT * FROM lines"

MERGE_NEW_EVENTS_SQL = f"""
WITH {FEED_CTE}, {LINES_CTE},
held AS (SELECT * EXCLUDE (delivery_id, arrived_at) FROM feed),
incoming AS (
    SELECT * EXCLUDE (file_id, line_no, malformed) FROM lines
    WHERE event_time IS NOT NULL OR price IS NOT NULL
        OR coalesce(user_id, user_city, product_id, product_cat, seller_id, action_type) NOTNULL),
tagged AS (
    SELECT event_time, 'before' AS part FROM held
    UNION ALL SELECT event_time, 'incoming' FROM incoming
    UNION ALL SELECT event_time, 'inserted' FROM (FROM incoming EXCEPT FROM held))
SELECT event_time::DATE AS event_day, count(*) FILTER (part = 'before') AS n_before,
    count(*) FILTER (part = 'incoming') AS n_incoming,
    count(*) FILTER (part = 'inserted') AS n_inserted,
    count(*) FILTER (part <> 'incoming') AS n_after
FROM tagged GROUP BY ALL
"""

_VERDICTS = f"""verdicts AS (
    SELECT delivery_id, unnest([
        {{'step': 1, 'field': 'event_time', 'missing': event_time IS NULL, 'valid': true}},
        (2, 'user_id', user_id IS NULL, regexp_full_match(user_id, 'usr_[0-9]+')),
        (3, 'product_id', product_id IS NULL, regexp_full_match(product_id, 'prod_[0-9]+')),
        (4, 'seller_id', seller_id IS NULL, regexp_full_match(seller_id, 'sel_[0-9]+')),
        (5, 'action_type', action_type IS NULL, {IS_KNOWN_ACTION}),
        (6, 'product_cat', product_cat IS NULL, min_price IS NOT NULL),
        (7, 'price', price IS NULL,
            min_price IS NULL OR isfinite(price) AND price BETWEEN min_price AND max_price),
        (8, 'user_city', user_city IS NULL, true)], recursive := true)
    FROM feed_events LEFT JOIN price_bands USING (product_cat))"""

SPLIT_VALID_EVENTS_SQL = f"""
WITH {_VERDICTS}
SELECT delivery_id, arg_min(field, step) AS reason
FROM verdicts WHERE field <> 'user_city' AND (missing OR NOT valid) GROUP BY delivery_id
"""

SALVAGE_EVENTS_SQL = rf"""
WITH {FEED_CTE},
held AS ({SPLIT_VALID_EVENTS_SQL}),
tidied AS (
    SELECT feed.* REPLACE (
        regexp_replace(lower(trim(user_id, ' ')), '^([0-9]+)$', 'usr_\1') AS user_id,
        regexp_replace(lower(trim(product_id, ' ')), '^([0-9]+)$', 'prod_\1') AS product_id,
        regexp_replace(lower(trim(seller_id, ' ')), '^([0-9]+)$', 'sel_\1') AS seller_id,
        upper(trim(action_type, ' ')) AS action_type, band.product_cat AS product_cat), reason
    FROM feed JOIN held USING (delivery_id) JOIN price_bands band
        ON lower(nfc_normalize(trim(feed.product_cat, ' '))) = lower(band.product_cat)
    WHERE event_time IS NOT NULL AND isfinite(price) AND price BETWEEN min_price AND max_price)
SELECT * FROM tidied
WHERE regexp_full_match(user_id, 'usr_[0-9]+') AND regexp_full_match(product_id, 'prod_[0-9]+')
    AND regexp_full_match(seller_id, 'sel_[0-9]+') AND {IS_KNOWN_ACTION}
"""

FEED_CONFORMANCE_SQL = f"""
WITH {_VERDICTS},
fields AS (
    SELECT unnest(['event_time', 'user_id', 'user_city', 'product_id', 'product_cat', 'seller_id',
        'action_type', 'price']) AS field)
SELECT field, count(step) AS n_rows, count(*) FILTER (missing) AS n_missing,
    count(*) FILTER (NOT missing AND NOT valid) AS n_invalid
FROM fields LEFT JOIN verdicts USING (field) GROUP BY field
"""

ACTION_MIX_SQL = """
WITH counts AS (SELECT action_type, count(*) AS n FROM feed_events GROUP BY action_type),
expected(action_type, expected_share) AS (VALUES ('VUES', 0.7), ('AIME', 0.2), ('ACHAT', 0.1))
SELECT action_type, coalesce(n, 0) AS n_events, coalesce(n / sum(n) OVER (), 0) AS share,
    coalesce(expected_share, 0)::DOUBLE AS expected_share
FROM counts FULL JOIN expected USING (action_type)
"""

ARCHIVE_LANDING_FILES_SQL = """
SELECT file_id, file_name, make_timestamp(epoch_us(modified_at)) AS modified_at,
    make_timestamp(epoch_us(modified_at))::DATE AS archive_day, strlen(content) AS n_bytes,
    sha256(content) AS sha256
FROM event_files WHERE ends_with(file_name, '.json')
ORDER BY modified_at DESC, file_id DESC OFFSET 100
"""
