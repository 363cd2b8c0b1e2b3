"""Synthetic marketplace test data. No IDs, cities or malformed files come from real records."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marketgraph.schema import EVENT_FIELDS
from marketgraph.sources.tables import SCHEMAS

START = datetime(2026, 3, 7, 10, 0)
PRICE_BANDS = [
    ("Mode", 5.0, 300.0),
    ("Maison", 10.0, 800.0),
    ("Électronique", 20.0, 2000.0),
]

EDGE_CASE_TEXTS = ["", " ", "NA", 'a,"b"', "two\nlines", "cr\r\nlf", "back\\", " pad "]
EDGE_CASE_TEXTS += ["🏡", "\uff5e", "#x"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of the test data."""
    return START + timedelta(seconds=seconds)


def make_event(
    seconds: float | None = 0, action: str | None = "VUES", **overrides
) -> dict:
    """Build a valid, on-time event with optional field overrides."""
    return {
        "arrived_at": at(seconds or 0),
        "event_time": None if seconds is None else at(seconds),
        "user_id": "usr_1",
        "user_city": "Paris",
        "product_id": "prod_1",
        "product_cat": "Mode",
        "seller_id": "sel_1",
        "action_type": action,
        "price": 20.0,
        **overrides,
    }


def as_json(row: dict, **options) -> str:
    """Serialize an event in the producer's JSON format."""
    fields = {name: row[name] for name in EVENT_FIELDS}
    event_time = fields.pop("event_time")
    return json.dumps(
        {"timestamp": event_time and event_time.isoformat(), **fields}, **options
    )


def as_csv(records: list[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named schema from tuples or dicts. Add missing delivery IDs."""
    fields = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return pa.Table.from_pylist(
        [{"delivery_id": n, **row} for n, row in enumerate(records)], schema
    )


def make_df(
    spark: SparkSession, rows: list, table_name: str = "feed_events"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(path: Path, **rows_by_table: list) -> Path:
    """Write all stored tables. Omitted tables are empty, except price bands, which have defaults."""
    path.mkdir(parents=True, exist_ok=True)
    rows_by_table.setdefault("price_bands", PRICE_BANDS)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            path / f"{name}.parquet",
        )
    return path


def make_edge_case_tables(seed: int = 1, n_events: int = 1_500) -> dict[str, list]:
    """Generate small tables with nulls, duplicates, ties, boundary values and hot keys."""
    rng = random.Random(seed)
    history = _make_history(rng, n_events)
    vertices, edges = _make_snapshots(rng)
    return {
        "feed_events": history,
        "event_files": _make_event_files(rng, history[:30] + _make_history(rng, 250)),
        "snapshot_vertices": vertices,
        "snapshot_edges": edges,
        "export_files": _make_export_files(rng, vertices, edges),
    }


def _random_skewed_id(rng: random.Random, prefix: str, n_ids: int) -> str | None:
    """Sample an ID. A third are one hot key; a few are null, malformed or of another entity type."""
    draw = rng.random()
    if draw < 0.08:
        return rng.choice(
            [None, None, "", f"{prefix}1\n", f"{prefix}٣", "sel_2", "🏡", "\uff5e"]
        )
    return f"{prefix}{0 if draw < 0.41 else rng.randrange(n_ids)}"


def _make_history(rng: random.Random, n_events: int) -> list[dict]:
    # Timestamps cluster within a microsecond of window, session and deadline boundaries.
    offsets = [0, 0, 10, 30, 40, 60, 70, 300, 1_800, 3_600, 3_630, 50_400]
    lags = [
        0,
        0,
        0,
        0,
        1,
        5,
        10,
        10.000001,
        45,
        400,
        -20,
        86_400,
        86_400.000001,
        -200_000,
    ]
    prices = [5.0, 10.0, 19.99, 20.0, 150.0, 150.0, 300.0, 300.01]
    prices += [0.0, -5.0, math.nan, math.inf, None]
    actions = (
        ["VUES"] * 5 + ["AIME"] * 3 + ["ACHAT"] * 5 + ["achat", "PROPOSE", "", None]
    )
    rows = []
    while len(rows) < n_events:
        seconds = (
            rng.choice([0, 1, 2, 5, 6, 7]) * 86_400
            + rng.choice(offsets)
            + rng.choice(offsets)
        )
        seconds += rng.choice([0, 0, 0, -1e-6, 1e-6])
        row = make_event(
            seconds if rng.random() < 0.96 else None,
            rng.choice(actions),
            arrived_at=at(seconds + rng.choice(lags)),
            user_id=_random_skewed_id(rng, "usr_", 40),
            user_city=rng.choice(
                ["Paris"] * 20 + ["Lyon"] * 5 + [None, *EDGE_CASE_TEXTS]
            ),
            product_id=_random_skewed_id(rng, "prod_", rng.choice([8, 60])),
            product_cat=rng.choice(
                [band[0] for band in PRICE_BANDS] * 4 + ["mode", "", None]
            ),
            seller_id=_random_skewed_id(rng, "sel_", 12),
            price=rng.choice(prices),
        )
        rows += [row] * rng.choice([1] * 150 + [2] * 10 + [25])
        if rng.random() < 0.05:
            rows.append({**row, "arrived_at": at(seconds + rng.choice(lags))})
    rows += [{**dict.fromkeys(EVENT_FIELDS), "arrived_at": at(3 * 86_400)}] * 25
    # Add disconnected components: a path, an isolated vertex and a vertex with only a self-loop.
    rows += [
        make_event(
            n,
            user_id=f"usr_9{(n + 1) // 2:02}",
            product_id=f"prod_9{n // 2:02}",
            seller_id=None,
        )
        for n in range(12)
    ]
    rows.append(make_event(user_id="usr_777", product_id=None, seller_id=None))
    rows.append(make_event(user_id="self", product_id="self", seller_id="self"))
    rng.shuffle(rows)
    return rows


def _make_event_files(rng: random.Random, events: list[dict]) -> list[tuple]:
    lines = [
        as_json(row)
        for row in events
        if row["price"] is None or math.isfinite(row["price"])
    ]
    offset_time = (
        at(90).replace(tzinfo=timezone.utc).astimezone(timezone(timedelta(hours=1)))
    )
    lines += [
        json.dumps(
            {
                "timestamp": offset_time.isoformat(),
                "user_id": 12,
                "product_id": "prod_1",
            }
        ),
        json.dumps(
            {"timestamp": "last night", "price": "12,50", "action_type": "AIME"}
        ),
        json.dumps(
            {
                "price": {"amount": 4},
                "product_cat": "Mode",
                "extra": {"user_id": "usr_5"},
            }
        ),
        "{}",
        "[1]",
        "<p>not JSON</p>",
        lines[0][:40],
        lines[1] + " junk",
    ] * 2
    rng.shuffle(lines)
    contents = [None, "", " \n\r\n", as_json(make_event(action="ACHAT"), indent=2)] * 2
    while lines:
        file_lines = [
            lines.pop() for _ in range(min(len(lines), rng.choice([1] * 8 + [6])))
        ]
        contents.append(
            rng.choice(["\n", "\r\n", "\n\n"]).join(file_lines) + rng.choice(["", "\n"])
        )
    rng.shuffle(contents)
    return [
        (
            n,
            f"event_{n}.{rng.choice(['json'] * 9 + ['tmp'])}",
            at(rng.randrange(25)),
            content,
        )
        for n, content in enumerate(contents)
    ]


def _make_snapshots(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def sample_vertex_id():
        return _random_skewed_id(
            rng, rng.choice(["usr_", "prod_", "sel_"]), rng.choice([4, 4, 80])
        )

    vertex_types = ["User", "Product", "Seller", "Robot", None]
    relationships = ["VUES", "VUES", "AIME", "ACHAT", "PROPOSE", "VOUT", None]
    vertices = [
        (
            rng.choice([-3, 5, 5, 5, 6, 40, 41]),
            sample_vertex_id(),
            rng.choice(vertex_types),
            label,
        )
        for label in ["Paris", "Paris", "Mode", None, *EDGE_CASE_TEXTS] * 12
    ]
    edges = [
        (
            rng.choice([-3, 5, 5, 5, 6, 7, 41]),
            sample_vertex_id(),
            sample_vertex_id(),
            relationship,
        )
        for relationship in relationships * 40
    ]
    vertices += [(50, "usr_1", "User", "Lyon"), (50, "prod_1", "Product", "x" * 9_000)]
    edges += [(50, "usr_1", "prod_1", "VUES"), (20, None, None, None)]
    return vertices + vertices[:10], edges + edges[:10]


def _make_export_files(
    rng: random.Random, vertices: list[tuple], edges: list[tuple]
) -> list[tuple]:
    def to_csv(header, rows, snapshot_id):
        return as_csv(
            [header.split(","), *(row[1:] for row in rows if row[0] == snapshot_id)]
        )

    csv_pairs = [
        (
            to_csv("id,type,label", vertices, snapshot_id),
            to_csv("src,dst,relationship", edges, snapshot_id),
        )
        for snapshot_id in sorted({row[0] for row in vertices + edges})
    ]
    vertices_csv, edges_csv = csv_pairs[-1]
    csv_pairs += [(vertices_csv, None), (vertices_csv, ""), ("", edges_csv)]
    csv_pairs += [(f"\r\n{vertices_csv}\r\nusr_2,Us", f"{edges_csv}usr_1")]
    files = [
        (export_id, name, at(rng.randrange(9)), content)
        for export_id, pair in enumerate(csv_pairs)
        for name, content in zip(["graph_vertices.csv", "graph_edges.csv"], pair)
    ]
    files.append((99, "graph_vertices.csv", at(0), vertices_csv))
    return [(file_id, *file) for file_id, file in enumerate(files)]
