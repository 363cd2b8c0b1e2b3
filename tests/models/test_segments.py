"""Tests for k-means segmentation of users with identical features."""

from marketgraph.models.segments import segment_users
from tests.support.marketplace import PRICE_BANDS, make_event, make_df
from tests.support.tables import rows_of


def test_users_with_identical_profiles_form_one_segment(spark):
    events_df = make_df(
        spark, [make_event(), make_event(), make_event(user_id="usr_2")]
    )
    segments_df = segment_users(events_df, make_df(spark, PRICE_BANDS, "price_bands"))
    assert sorted(rows_of(segments_df)) == [("usr_1", 2, 0), ("usr_2", 1, 0)]
