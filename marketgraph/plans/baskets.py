"""Market basket analysis: co-purchases, recommendations, and product and user similarity."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import baskets
from marketgraph.sources.tables import feed_events


def co_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of products with at least two common buyers, with their lift.

    A ``lift`` above 1 means more common buyers than the two products' popularity would explain,
    which makes them candidates for a bundle.
    """
    return baskets.find_co_purchased_products(feed_events(spark, data_dir))


def product_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the co-purchase graph to identify tightly clustered products.

    The graph's edges are the pairs from ``co_purchased_products``. ``clustering`` is the local
    clustering coefficient: the fraction of a product's neighbour pairs that are also connected.
    """
    return baskets.product_triangles(feed_events(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five most similar products by user overlap.

    A product's users are those who liked or bought it. ``jaccard`` divides the intersection of two
    user sets by their union, so that a bestseller is not similar to everything.
    """
    return baskets.similar_products(feed_events(spark, data_dir))


def also_bought_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to each buyer based on co-purchases.

    Each product a user bought contributes its top ten co-purchased products as candidates, and
    ``score`` sums their common buyer counts. Products the user already bought are excluded.
    """
    return baskets.also_bought(feed_events(spark, data_dir))


def purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine purchase association rules with a confidence of at least 0.5.

    A rule has one or two antecedent products and the consequent ``then_product``. Its ``support``,
    the number of users who bought all its products, is at least three.
    """
    return baskets.purchase_rules(feed_events(spark, data_dir))


def shared_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate accounts that bought four or more of the same products.

    Each row has the number of shared products and both basket sizes, since the same overlap is a
    stronger signal for small baskets.
    """
    return baskets.shared_purchase_pairs(feed_events(spark, data_dir))


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that like and buy nearly the same products.

    Both have at least five products, and the ``jaccard`` similarity of their sets is 0.7 or more.
    The search is exact, so no such pair is missed.
    """
    return baskets.find_lookalike_users(feed_events(spark, data_dir))


def _overlaps_sql(entity_col: str, token_col: str, actions: str) -> str:
    return f"""members AS (
    SELECT *, count(*) OVER (PARTITION BY owner) AS size FROM (
        SELECT DISTINCT {entity_col} AS owner, {token_col} AS token FROM feed_events
        WHERE action_type IN ({actions}) AND user_id IS NOT NULL AND product_id IS NOT NULL)),
pairs AS (
    SELECT x.owner AS a, y.owner AS b, count(*) AS n_shared, x.size AS n_a, y.size AS n_b,
        count(*) / (x.size + y.size - count(*)) AS jaccard
    FROM members x JOIN members y ON x.token = y.token AND x.owner <> y.owner
    GROUP BY x.owner, y.owner, x.size, y.size)"""


_COMMON_BUYERS = _overlaps_sql("product_id", "user_id", "'ACHAT'")
_COMMON_FANS = _overlaps_sql("product_id", "user_id", "'AIME', 'ACHAT'")
_COMMON_PURCHASES = _overlaps_sql("user_id", "product_id", "'ACHAT'")
_COMMON_TASTES = _overlaps_sql("user_id", "product_id", "'AIME', 'ACHAT'")

CO_PURCHASED_PRODUCTS_SQL = f"""
WITH {_COMMON_BUYERS}
SELECT a AS product_a, b AS product_b, n_shared AS n_buyers,
    n_shared * (SELECT count(DISTINCT token) FROM members) / (n_a * n_b) AS lift
FROM pairs WHERE a < b AND n_shared >= 2
"""

PRODUCT_TRIANGLES_SQL = f"""
WITH {_COMMON_BUYERS},
arcs AS (SELECT a, b FROM pairs WHERE n_shared >= 2),
closed AS (
    SELECT x.a, count(*) AS n
    FROM arcs x JOIN arcs y ON y.a = x.a AND x.b < y.b JOIN arcs z ON z.a = x.b AND z.b = y.b
    GROUP BY x.a)
SELECT a AS product_id, count(*) AS n_neighbours, coalesce(n, 0) AS n_triangles,
    coalesce(2 * n / (count(*) * (count(*) - 1)), 0) AS clustering
FROM arcs LEFT JOIN closed USING (a) GROUP BY a, n
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH {_COMMON_FANS}
SELECT a AS product_id,
    (row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b))::INT AS position,
    b AS similar_id, n_shared, jaccard
FROM pairs QUALIFY position <= 5
"""

ALSO_BOUGHT_SUGGESTIONS_SQL = f"""
WITH {_COMMON_BUYERS},
partners AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY a ORDER BY n_shared DESC, b) <= 10),
scored AS (
    SELECT token, b AS owner, sum(n_shared)::BIGINT AS score
    FROM members JOIN partners ON a = members.owner GROUP BY token, b)
SELECT token AS user_id,
    (row_number() OVER (PARTITION BY token ORDER BY score DESC, owner))::INT AS position,
    owner AS product_id, score
FROM scored ANTI JOIN members USING (token, owner) QUALIFY position <= 5
"""

PURCHASE_RULES_SQL = f"""
WITH {_COMMON_BUYERS},
triples AS (
    SELECT x.owner AS a, y.owner AS b, z.owner AS c, count(*) AS support
    FROM members x JOIN members y USING (token) JOIN members z USING (token)
    WHERE x.owner < y.owner AND z.owner NOT IN (x.owner, y.owner) GROUP BY ALL),
candidates AS (
    SELECT a AS if_a, b AS if_b, c AS then_product, support, support / n_shared AS confidence
    FROM triples JOIN pairs USING (a, b)
    UNION ALL SELECT a, NULL, b, n_shared, n_shared / n_a FROM pairs)
SELECT * FROM candidates WHERE support >= 3 AND confidence >= 0.5
"""

SHARED_PURCHASE_PAIRS_SQL = f"""
WITH {_COMMON_PURCHASES}
SELECT a AS user_a, b AS user_b, n_shared, n_a, n_b FROM pairs WHERE a < b AND n_shared >= 4
"""

APPROX_LOOKALIKE_USERS_SQL = f"""
WITH {_COMMON_TASTES}
SELECT a AS user_a, b AS user_b, jaccard FROM pairs
WHERE a < b AND least(n_a, n_b) >= 5 AND n_shared * 10 >= (n_a + n_b - n_shared) * 7
"""
