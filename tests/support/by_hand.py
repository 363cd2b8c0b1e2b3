"""Simple, unoptimized reference implementations of the library's computations."""

import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta, timezone

from marketgraph.schema import EVENT_FIELDS

ACTIONS = ("VUES", "AIME", "ACHAT")
CUTOFF = datetime(2026, 3, 13)

Event = namedtuple("Event", EVENT_FIELDS)


def decode(line: str) -> Event | None:
    """Parse a JSON line into an event, or return None if the line is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        raw = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(raw, dict):
        return None
    strings = (
        None if raw.get(name) is None else str(raw[name])
        for name in Event._fields[1:-1]
    )
    price = float(raw["price"]) if type(raw.get("price")) in (int, float) else None
    return Event(_parse_timestamp(raw.get("timestamp")), *strings, price)


def _parse_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not re.match(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d", text):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def parse_events(content: str | None) -> list[Event]:
    return [event for line in (content or "").split("\n") if (event := decode(line))]


def window_starts(event_time: datetime | None) -> list[datetime]:
    if event_time is None:
        return []
    latest_start = event_time.replace(
        second=event_time.second // 30 * 30, microsecond=0
    )
    return [latest_start - timedelta(seconds=30), latest_start]


def extract_vertices(event) -> list[tuple]:
    candidates = [
        (event.user_id, "User", event.user_city),
        (event.product_id, "Product", event.product_cat),
        (event.seller_id, "Seller", event.seller_id),
    ]
    return [vertex for vertex in candidates if vertex[0] is not None]


def edges(event) -> list[tuple]:
    candidates = [(event.seller_id, event.product_id, "PROPOSE")]
    if event.action_type in ACTIONS:
        candidates.append((event.user_id, event.product_id, event.action_type))
    return [edge for edge in candidates if None not in edge]


def filter_interactions(events) -> list:
    return [
        e
        for e in events
        if e.action_type in ACTIONS
        and None not in (e.user_id, e.product_id, e.event_time)
    ]


def build_adjacency(pairs) -> dict[str, set[str]]:
    """Build an undirected adjacency map, skipping self-loops and edges with a null endpoint."""
    adjacency = defaultdict(set)
    for a, b in pairs:
        if None not in (a, b) and a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return dict(adjacency)


def build_interaction_adjacency(events) -> dict[str, set[str]]:
    """Build the adjacency map of the interaction graph, including isolated vertices."""
    empty_adjacency = {
        vertex[0]: set() for event in events for vertex in extract_vertices(event)
    }
    return empty_adjacency | build_adjacency(
        edge[:2] for event in events for edge in edges(event)
    )


def hop_distances(
    adjacency: dict[str, set[str]], source: str, max_hops: int | None = None
) -> dict[str, int]:
    hops, frontier, distance = {source: 0}, {source}, 0
    while frontier and distance != max_hops:
        distance += 1
        frontier = (
            set().union(*(adjacency[vertex] for vertex in frontier)) - hops.keys()
        )
        hops.update(dict.fromkeys(frontier, distance))
    return hops


def connected_components(adjacency: dict[str, set[str]]) -> dict[str, str]:
    component_ids = {}
    for vertex in sorted(adjacency):
        if vertex not in component_ids:
            component_ids.update(
                dict.fromkeys(hop_distances(adjacency, vertex), vertex)
            )
    return component_ids


def pairwise_auc(positives, negatives) -> float:
    """Return the fraction of pairs where the positive outscores the negative. Ties count as half."""
    negatives = sorted(negatives)
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)
