"""Brute-force DuckDB reference queries for the exact neighbour searches."""

from basketspace.plans.shared_sql import (
    POINTS,
    PROFILE_METRICS,
    SET_METRICS,
    SETS,
    VECTORS,
)

_ANCHOR_DISTANCES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS metric, a.user_id AS anchor_id, b.user_id AS neighbour_id, {sql} AS distance
    FROM anchors a JOIN points b ON a.user_id <> b.user_id"""
    for name, sql in PROFILE_METRICS.items()
)

ANCHOR_NEIGHBOURS = f"""
WITH RECURSIVE {POINTS},
anchors AS (SELECT * FROM points SEMI JOIN anchor_customers USING (user_id))
SELECT
    metric, anchor_id,
    (row_number() OVER (
        PARTITION BY metric, anchor_id ORDER BY round(distance, 9), neighbour_id
    ))::INT AS neighbour_rank,
    neighbour_id, distance
FROM ({_ANCHOR_DISTANCES}) QUALIFY neighbour_rank <= 10
"""

NEIGHBOUR_OVERLAP = f"""
WITH {SETS},
anchors AS (SELECT * FROM sets SEMI JOIN anchor_customers USING (user_id)),
overlap AS (
    SELECT a.user_id AS anchor_id, b.user_id AS other_id, count(*) AS n
    FROM (SELECT * FROM bought SEMI JOIN anchors USING (user_id)) a
    JOIN bought b USING (product_id) GROUP BY ALL
),
shapes AS (
    SELECT anchor_id, other_id, p, q, coalesce(n, 0) AS shared
    FROM anchors a(anchor_id, p) JOIN sets b(other_id, q) ON anchor_id <> other_id
    LEFT JOIN overlap USING (anchor_id, other_id)
),
chosen AS (
    SELECT
        anchor_id,
        row_number() OVER (w ORDER BY round({SET_METRICS["cosine"]}, 9), other_id) <= 10 AS c,
        row_number() OVER (w ORDER BY round({SET_METRICS["euclidean"]}, 9), other_id) <= 10 AS e,
        row_number() OVER (w ORDER BY round({SET_METRICS["jaccard"]}, 9), other_id) <= 10 AS j
    FROM shapes WINDOW w AS (PARTITION BY anchor_id)
)
SELECT
    anchor_id,
    unnest(['cosine', 'cosine', 'euclidean']) AS metric_a,
    unnest(['euclidean', 'jaccard', 'jaccard']) AS metric_b,
    unnest([count(*) FILTER (c AND e), count(*) FILTER (c AND j), count(*) FILTER (e AND j)])::INT
        AS shared_neighbours
FROM anchors a(anchor_id) LEFT JOIN chosen USING (anchor_id) GROUP BY anchor_id
"""

NEAREST_CUSTOMERS = f"""
WITH {VECTORS},
lists AS (
    SELECT user_id, min_by((other, distance), (round(distance, 9), other), 5) AS nearest
    FROM (
        SELECT a.user_id, b.user_id AS other, list_distance(a.vec, b.vec) AS distance
        FROM vectors a JOIN vectors b ON a.user_id <> b.user_id
    )
    GROUP BY user_id
)
SELECT user_id, place::INT AS neighbour_rank, found[1] AS neighbour_id, found[2] AS distance
FROM (SELECT user_id, generate_subscripts(nearest, 1) AS place, unnest(nearest) AS found FROM lists)
"""

SIMILAR_PAIRS = f"""
WITH {SETS},
established AS (
    SELECT user_id, product_id, size FROM bought JOIN sets USING (user_id) WHERE size >= 10
)
SELECT
    a.user_id AS id_a, b.user_id AS id_b, count(*) AS shared_products,
    1 - count(*) / (a.size + b.size - count(*)) AS distance
FROM established a JOIN established b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 2 * count(*) >= a.size + b.size - count(*)
"""

SET_LINKS = f"""
WITH pairs AS MATERIALIZED ({SIMILAR_PAIRS}), {SETS},
members AS (SELECT min(user_id) OVER (PARTITION BY items) AS set_id, user_id, size FROM sets)
SELECT
    'member' AS row_kind, set_id, user_id AS other_id, size AS shared_products,
    0::DOUBLE AS distance
FROM members
UNION ALL
SELECT 'link', * FROM pairs
WHERE id_a IN (SELECT set_id FROM members) AND id_b IN (SELECT set_id FROM members)
"""

LOOKALIKE_GROUPS = f"""
WITH RECURSIVE
pairs AS MATERIALIZED ({SIMILAR_PAIRS}),
links AS (SELECT id_a, id_b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reached(user_id, other) AS (
    SELECT id_a, id_a FROM links
    UNION
    SELECT user_id, id_b FROM reached JOIN links ON other = id_a
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id)
"""
