"""Domain constants and record schemas for the marketplace."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# User action types as they appear in the feed, and each action's expected share of events.
VIEW = "VUES"
LIKE = "AIME"
PURCHASE = "ACHAT"
ACTIONS = (VIEW, LIKE, PURCHASE)
EXPECTED_SHARES = {VIEW: 0.7, LIKE: 0.2, PURCHASE: 0.1}

# The relationship between a seller and a product that they offer.
OFFER = "PROPOSE"

# The vertex types, and the expected prefix of each id field.
USER = "User"
PRODUCT = "Product"
SELLER = "Seller"
ID_PREFIXES = {"user_id": "usr_", "product_id": "prod_", "seller_id": "sel_"}

# The eight fields of an event, all nullable. In JSON, event_time has the key "timestamp".
EVENT_FIELDS = {
    "event_time": "timestamp",
    "user_id": "string",
    "user_city": "string",
    "product_id": "string",
    "product_cat": "string",
    "seller_id": "string",
    "action_type": "string",
    "price": "double",
}
JSON_TIME_KEY = "timestamp"

EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_FIELDS.items()
)
DELIVERY_SCHEMA = f"delivery_id bigint, arrived_at timestamp, {EVENT_SCHEMA}"
VERTEX_SCHEMA = "id string, type string, label string"
EDGE_SCHEMA = "src string, dst string, relationship string"

VERTEX_COLUMNS = ("id", "type", "label")
EDGE_COLUMNS = ("src", "dst", "relationship")


@dataclass(frozen=True)
class Graph:
    """A property graph as vertex and edge DataFrames. Either may have additional columns."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        for df, required_cols in (
            (self.vertices, VERTEX_COLUMNS),
            (self.edges, EDGE_COLUMNS),
        ):
            missing_cols = set(required_cols) - set(df.columns)
            if missing_cols:
                raise ValueError(
                    f"a graph table lacks the columns {sorted(missing_cols)}"
                )
