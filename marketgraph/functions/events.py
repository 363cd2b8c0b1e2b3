"""Predicates and aggregates over the columns of an event."""

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from marketgraph.schema import ACTIONS, EVENT_FIELDS, LIKE, PURCHASE, VIEW


def all_not_null(*columns: str) -> Column:
    """Check that none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def has_any_event_field() -> Column:
    """Check that at least one of the eight event fields is non-null."""
    return reduce(or_, (col(name).isNotNull() for name in EVENT_FIELDS))


def is_action(*actions: str) -> Column:
    """Check that the event's action exactly matches one of ``actions``."""
    return col("action_type").isin(*actions)


def is_interaction() -> Column:
    """Check that the event is a view, like or purchase with non-null user and product ids."""
    return is_action(*ACTIONS) & all_not_null("user_id", "product_id")


def is_finite(column: str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark sorts above infinity."""
    return (col(column) > -math.inf) & (col(column) < math.inf)


def has_valid_price() -> Column:
    """Check that the price is finite and positive."""
    return is_finite("price") & (col("price") > 0)


def action_counters() -> list[Column]:
    """Return the aggregates ``n_views``, ``n_likes`` and ``n_purchases``."""
    names = {VIEW: "n_views", LIKE: "n_likes", PURCHASE: "n_purchases"}
    return [count_if(is_action(action)).alias(name) for action, name in names.items()]


def revenue() -> Column:
    """Return an aggregate that sums valid purchase prices, giving 0 if there are none."""
    return F.sum(
        when(is_action(PURCHASE) & has_valid_price(), col("price")).otherwise(0.0)
    )


def event_order_struct(*columns: str) -> Column:
    """Return a struct of ``columns`` that sorts by event time, then by delivery id.

    Its ``min`` or ``max`` gives the first or last event of a group without sorting the group
    in a single task.
    """
    return struct("event_time", "delivery_id", *columns)
