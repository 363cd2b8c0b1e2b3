"""Data quality checks for the event feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    concat,
    count,
    count_if,
    create_map,
    inline,
    lit,
    lower,
    struct,
    trim,
    upper,
    when,
)

from marketgraph.balanced.skew import skew_join
from marketgraph.functions.events import is_action, is_finite, all_not_null
from marketgraph.schema import ACTIONS, EVENT_FIELDS, EXPECTED_SHARES, ID_PREFIXES
from marketgraph.storage.scratch import materialize


def _join_price_bands(events: DataFrame, bands: DataFrame) -> DataFrame:
    return skew_join(events, bands, "product_cat", "left")


def _validation_rules() -> dict[str, Column]:
    """Return each field's predicate in validation order: true if valid, null if undetermined."""
    in_band = is_finite("price") & col("price").between(
        col("min_price"), col("max_price")
    )
    return {
        "event_time": all_not_null("event_time"),
        **{
            name: col(name).rlike(rf"\A{prefix}[0-9]+\z")
            for name, prefix in ID_PREFIXES.items()
        },
        "action_type": is_action(*ACTIONS),
        "product_cat": all_not_null("min_price"),
        "price": when(all_not_null("min_price"), in_band),
    }


def count_rule_violations(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Count the missing and invalid values of each event field."""
    rules = _validation_rules()
    field_counts = (
        struct(
            lit(name).alias("field"),
            count("*").alias("n_rows"),
            count_if(~all_not_null(name)).alias("n_missing"),
            count_if(all_not_null(name) & ~rules.get(name, lit(True))).alias(
                "n_invalid"
            ),
        )
        for name in EVENT_FIELDS
    )
    report = _join_price_bands(events, bands).agg(array(*field_counts).alias("tallies"))
    return report.select(inline("tallies"))


def split_valid(events: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into valid and invalid; ``reason`` is an invalid row's first failing field."""
    failures = (
        when(~rule.eqNullSafe(True), name) for name, rule in _validation_rules().items()
    )
    reason = coalesce(*failures).alias("reason")
    validated = _join_price_bands(events, bands).select(*events.columns, reason)
    return validated.filter(~all_not_null("reason")).drop("reason"), validated.filter(
        all_not_null("reason")
    )


def repair_invalid_events(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Normalize invalid events and return those that now pass, with their original ``reason``.

    Fixes surrounding whitespace, case, missing id prefixes and decomposed accents in categories.
    Nothing is imputed: events with a missing value or an invalid price remain invalid.
    """

    def normalize_id(name: str) -> Column:
        text = lower(trim(name))
        is_numeric = text.rlike(r"\A[0-9]+\z")
        return when(is_numeric, concat(lit(ID_PREFIXES[name]), text)).otherwise(text)

    category_key = collate(trim("product_cat"), "UNICODE_CI").alias("spelling")
    canonical_category = when(count("*") == 1, F.min("product_cat")).alias("known")
    categories = bands.groupBy(category_key).agg(canonical_category)
    _, invalid = split_valid(events, bands)
    normalized = (
        invalid.select("*", category_key)
        .join(categories, "spelling", "left")
        .withColumns(
            {
                **{name: normalize_id(name) for name in ID_PREFIXES},
                "action_type": upper(trim("action_type")),
                "product_cat": coalesce("known", "product_cat"),
            }
        )
    )
    repaired, _ = split_valid(
        materialize(normalized.withColumnRenamed("reason", "held_for")), bands
    )
    return repaired.select(*events.columns, col("held_for").alias("reason"))


def find_out_of_band_prices(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Find batch or streaming events priced outside their category's band, and on what ``side``."""
    price = col("price")
    side = when(price < col("min_price"), "below").when(
        price > col("max_price"), "above"
    )
    return (
        skew_join(events.filter(is_finite("price")), bands, "product_cat")
        .select(*events.columns, side.alias("side"))
        .filter(all_not_null("side"))
    )


def compute_action_distribution(events: DataFrame) -> DataFrame:
    """Return each action's observed and expected share of all rows. Known actions always appear."""
    shares = create_map(
        *(lit(value) for entry in EXPECTED_SHARES.items() for value in entry)
    )
    expected = events.sparkSession.tvf.explode(shares).toDF(
        "action_type", "expected_share"
    )
    counts = events.groupBy("action_type").agg(count("*").alias("n_events"))
    n_rows = counts.agg(F.sum("n_events")).scalar()
    return (
        counts.join(expected, "action_type", "full")
        .withColumn("share", col("n_events") / n_rows)
        .select("action_type", "n_events", "share", "expected_share")
        .fillna(0)
    )
