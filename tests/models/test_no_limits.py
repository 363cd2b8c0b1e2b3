"""Tests that models use all input, regardless of event age or category cardinality."""

from datetime import timezone

import pytest

from marketgraph.models import forecast, listings
from marketgraph.models.segments import segment_users
from tests.support.marketplace import at, make_event, make_df
from tests.support.tables import rows_of, stored_tables

HOUR, DAY = 3_600, 86_400

MANY_PRICE_BANDS = [(f"cat_{n:03}", 1.0, 100.0) for n in range(501)]


def test_forecast_trains_on_old_events(spark):
    # Ten views an hour for three whole days, a year before the cutoff.
    events = [make_event(14 * HOUR + n * 360) for n in range(720)]
    cutoff = at(365 * DAY).replace(tzinfo=timezone.utc)
    rows = rows_of(forecast.forecast_action_counts(make_df(spark, events), cutoff))
    assert [row.forecast for row in rows] == [
        10 * (row.action_type == "VUES") for row in rows
    ]
    assert len(rows) == 216


def test_segmentation_and_category_inference_support_hundreds_of_bands(spark):
    events = [
        make_event(
            user_id=f"usr_{n}",
            seller_id=f"sel_{n}",
            product_id=f"p{n}_{k}",
            product_cat=category,
        )
        for n, (category, *_) in enumerate(MANY_PRICE_BANDS)
        for k in range(2)
    ]
    input_dfs = make_df(spark, events), make_df(spark, MANY_PRICE_BANDS, "price_bands")
    assert [row.n_events for row in rows_of(segment_users(*input_dfs))] == [2] * 501
    predictions = rows_of(listings.infer_categories(*input_dfs))
    assert len(predictions) == 1_002 and all(
        row.predicted_cat == row.known_cat for row in predictions
    )


def test_empty_price_bands_yield_no_segments_or_categories(spark):
    input_dfs = make_df(spark, [make_event()]), make_df(spark, [], "price_bands")
    assert rows_of(segment_users(*input_dfs)) == []
    assert rows_of(listings.infer_categories(*input_dfs)) == [("prod_1", None, None)]
