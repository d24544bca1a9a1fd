"""DuckDB reference queries for the distance jobs."""

from basketspace.plans.shared_sql import (
    POINTS,
    PROFILE_METRICS,
    SET_METRICS,
    SETS,
    draw_order,
)

_PROFILE_COLUMNS = ", ".join(
    f"{sql} AS {name}" for name, sql in PROFILE_METRICS.items()
)
_MEAN_COLUMNS = ", ".join(
    f"avg({sql}) AS {name}" for name, sql in PROFILE_METRICS.items()
)
_SET_COLUMNS = ", ".join(f"{sql} AS {name}" for name, sql in SET_METRICS.items())

PROFILE_DISTANCES = f"""
WITH RECURSIVE {POINTS}
SELECT * FROM customer_pairs LEFT JOIN (
    SELECT pair_id, {_PROFILE_COLUMNS}
    FROM customer_pairs JOIN points a ON a.user_id = id_a JOIN points b ON b.user_id = id_b
) USING (pair_id)
"""

METRIC_AGREEMENT = f"""
WITH
metrics AS (SELECT unnest({list(PROFILE_METRICS)}) AS metric),
rounded AS (
    SELECT pair_id, metric, round(distance, 9) AS distance
    FROM ({PROFILE_DISTANCES}) UNPIVOT (distance FOR metric IN ({", ".join(PROFILE_METRICS)}))
),
ranked AS MATERIALIZED (
    SELECT
        pair_id, metric,
        rank() OVER (PARTITION BY metric ORDER BY distance)
            + (count(*) OVER (PARTITION BY metric, distance) - 1) / 2 AS place
    FROM rounded
),
paired AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.place AS x, b.place AS y
    FROM ranked a JOIN ranked b USING (pair_id)
)
SELECT
    metric_a, metric_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (SELECT * FROM metrics a(metric_a) JOIN metrics b(metric_b) ON metric_a < metric_b)
LEFT JOIN paired USING (metric_a, metric_b)
GROUP BY metric_a, metric_b
"""

PURCHASE_DISTANCES = f"""
WITH {SETS}
SELECT pair_id, id_a, id_b, shared AS shared_products, {_SET_COLUMNS}
FROM customer_pairs LEFT JOIN (
    SELECT pair_id, a.size AS p, b.size AS q, len(list_intersect(a.items, b.items)) AS shared
    FROM customer_pairs JOIN sets a ON a.user_id = id_a JOIN sets b ON b.user_id = id_b
) USING (pair_id)
"""

SAMPLE_MEAN_DISTANCES = f"""
WITH RECURSIVE {POINTS},
drawn AS MATERIALIZED (SELECT * FROM points ORDER BY {draw_order()} LIMIT 50000)
SELECT * FROM (SELECT user_id FROM drawn) LEFT JOIN (
    SELECT a.user_id, {_MEAN_COLUMNS}
    FROM drawn a JOIN drawn b ON a.user_id <> b.user_id GROUP BY a.user_id
) USING (user_id)
"""

MAHALANOBIS_OUTLIERS = f"""
WITH RECURSIVE {POINTS},
centre AS (
    SELECT list(mean ORDER BY dim) AS middle
    FROM (SELECT dim, avg(white[dim]) AS mean FROM points, feature_names GROUP BY dim)
),
scored AS (SELECT user_id, list_distance(white, middle) AS distance FROM points, centre)
SELECT (row_number() OVER (ORDER BY round(distance, 9) DESC, user_id))::INT AS outlier_rank, *
FROM scored QUALIFY outlier_rank <= 100
"""
