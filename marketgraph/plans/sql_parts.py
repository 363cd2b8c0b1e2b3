"""DuckDB SQL fragments shared by the queries of several jobs."""

IS_KNOWN_ACTION = "action_type IN ('VUES', 'AIME', 'ACHAT')"
IS_INTERACTION = f"{IS_KNOWN_ACTION} AND user_id IS NOT NULL AND product_id IS NOT NULL"
HAS_VALID_PRICE = "isfinite(price) AND price > 0"

# The event history with its timestamps converted to timezone-naive UTC.
FEED_CTE = """feed AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        make_timestamp(epoch_us(event_time)) AS event_time)
    FROM feed_events)"""

# The non-blank lines of the landing files, parsed into the eight event fields.
LINES_CTE = r"""split_lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, string_split(content, chr(10)) AS parts FROM event_files)),
objects AS (
    SELECT file_id, line_no,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM split_lines WHERE regexp_matches(line, '\S')),
lines AS (
    SELECT file_id, line_no, doc IS NULL AS malformed,
        CASE WHEN regexp_matches(doc ->> 'timestamp', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
            THEN make_timestamp(epoch_us(TRY_CAST(
                regexp_replace(doc ->> 'timestamp', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
        END AS event_time,
        doc ->> 'user_id' AS user_id, doc ->> 'user_city' AS user_city,
        doc ->> 'product_id' AS product_id, doc ->> 'product_cat' AS product_cat,
        doc ->> 'seller_id' AS seller_id, doc ->> 'action_type' AS action_type,
        CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> 'price')::DOUBLE END AS price
    FROM objects)"""

# The fragments below require a preceding `feed` CTE.

WINDOWED_CTE = """windowed AS (
    SELECT *, window_start + INTERVAL 60 SECOND AS window_end
    FROM (
        SELECT *, time_bucket(INTERVAL 30 SECOND, event_time)
            - unnest([INTERVAL 0 SECOND, INTERVAL 30 SECOND]) AS window_start
        FROM feed WHERE event_time IS NOT NULL))"""

VERTEX_OCCURRENCES_CTE = """sightings AS (
    SELECT * FROM (
        SELECT user_id AS id, 'User' AS type, user_city AS label, * FROM feed
        UNION ALL SELECT product_id, 'Product', product_cat, * FROM feed
        UNION ALL SELECT seller_id, 'Seller', seller_id, * FROM feed)
    WHERE id IS NOT NULL)"""

VERTICES_CTE = f"""{VERTEX_OCCURRENCES_CTE},
vertices AS (
    SELECT id, type, label FROM sightings
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY event_time DESC NULLS LAST, type, label DESC NULLS LAST) = 1)"""

EDGES_CTE = f"""supports AS (
    SELECT user_id AS src, product_id AS dst, action_type AS relationship, event_time
    FROM feed WHERE {IS_INTERACTION}
    UNION ALL
    SELECT seller_id, product_id, 'PROPOSE', event_time
    FROM feed WHERE seller_id IS NOT NULL AND product_id IS NOT NULL),
edges AS (
    SELECT src, dst, relationship FROM supports WHERE relationship <> 'PROPOSE'
    UNION ALL
    SELECT DISTINCT src, dst, relationship FROM supports WHERE relationship = 'PROPOSE')"""

# Both directions of every edge of the undirected graph.
ARCS_CTE = f"""{VERTICES_CTE}, {EDGES_CTE},
arcs AS (
    SELECT src AS id, dst AS neighbour FROM edges WHERE src <> dst
    UNION SELECT dst, src FROM edges WHERE src <> dst)"""
