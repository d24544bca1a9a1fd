"""DuckDB reference queries for the sampling jobs."""

from basketspace.plans.quality_sql import health_checks_sql, summary_sql
from basketspace.plans.shared_sql import (
    ADVISED_METRIC,
    FEATURES,
    FINGERPRINTS,
    LINES,
    SAMPLE_SIZES,
    draw_order,
)

_RANKS = f"""
customer_ids AS (SELECT DISTINCT user_id FROM lines WHERE user_id IS NOT NULL),
ranks AS (SELECT *, row_number() OVER (ORDER BY {draw_order()}) AS draw_rank FROM customer_ids)"""

SAMPLE_KEYS = f"""
WITH {LINES}, {_RANKS}
SELECT user_id, draw_rank::INT AS draw_rank FROM ranks WHERE draw_rank <= 50000
"""

SAMPLE_VERDICTS = f"""
WITH {LINES}, {_RANKS},
drawn AS (SELECT * FROM lines JOIN ranks USING (user_id) WHERE draw_rank <= 50000)
SELECT
    s.customers, s.line_count AS sample_rows,
    round(f.reorder_rate, 4) AS reorder_rate_full,
    round(s.reorder_rate, 4) AS reorder_rate_sample,
    round(f.avg_orders_per_customer, 2) AS avg_orders_per_user_full,
    round(s.avg_orders_per_customer, 2) AS avg_orders_per_user_sample,
    f.departments::INT AS dept_coverage_full, s.departments::INT AS dept_coverage_sample,
    coalesce(abs(f.reorder_rate - s.reorder_rate) < 0.02, false) AS rate_ok,
    f.departments = s.departments AS coverage_ok,
    (SELECT bool_and(passed) FROM ({health_checks_sql("drawn")})) AS healthy
FROM ({summary_sql("lines")}) f, ({summary_sql("drawn")}) s
"""

SAMPLE_RETENTION = f"""
WITH {LINES}, {_RANKS}, {SAMPLE_SIZES}
SELECT *, 100 * rows_kept / nullif(rows_total, 0) AS percent_kept FROM (
    SELECT
        sample_size, count(DISTINCT user_id) AS customers_kept, count(user_id) AS rows_kept,
        (SELECT count(*) FROM lines) AS rows_total
    FROM sizes LEFT JOIN (lines JOIN ranks USING (user_id)) ON draw_rank <= sample_size
    GROUP BY sample_size
)
"""

REPRESENTATIVENESS = f"""
WITH {LINES}, {SAMPLE_SIZES},
seeds(seed) AS (VALUES (42), (43), (44), (45), (46)),
ranks AS (
    SELECT
        user_id, seed AS drawn_with,
        row_number() OVER (PARTITION BY seed ORDER BY {draw_order("seed")}) AS draw_rank
    FROM seeds, (SELECT DISTINCT user_id FROM lines WHERE user_id IS NOT NULL)
),
figures AS (
    SELECT
        sample_size, seed, avg(reordered) AS reorder_rate,
        abs(avg(reordered) - (SELECT avg(reordered) FROM lines)) AS rate_gap,
        count(DISTINCT order_id) / nullif(count(DISTINCT user_id), 0) AS avg_orders_per_user,
        ((SELECT count(DISTINCT department) FROM lines) - count(DISTINCT department))::INT
            AS missing_departments
    FROM (SELECT * FROM sizes, seeds)
    LEFT JOIN (lines JOIN ranks USING (user_id)) ON drawn_with = seed AND draw_rank <= sample_size
    GROUP BY sample_size, seed
)
SELECT *, coalesce(rate_gap < 0.02, false) AS rate_ok, missing_departments = 0 AS coverage_ok
FROM figures
"""

DEPARTMENT_COVERAGE = f"""
WITH {LINES}, {_RANKS}
SELECT
    department, count(order_id) AS line_count, count(DISTINCT user_id) AS customers,
    min(draw_rank) AS smallest_sample
FROM (SELECT DISTINCT department FROM departments WHERE department IS NOT NULL)
LEFT JOIN lines USING (department) LEFT JOIN ranks USING (user_id)
GROUP BY department
"""

FEATURE_DRIFT = f"""
WITH {FEATURES}, {_RANKS}, {SAMPLE_SIZES}
SELECT
    sample_size, feature, avg(raw) AS mean_full,
    avg(raw) FILTER (draw_rank <= sample_size) AS mean_sample,
    CASE WHEN min(raw) < max(raw) THEN (mean_sample - mean_full) / stddev_samp(raw) END AS drift
FROM (SELECT sample_size, feature FROM sizes, feature_names)
LEFT JOIN (raw_cells JOIN ranks USING (user_id)) USING (feature)
GROUP BY sample_size, feature
"""

# Group 0 represents the full customer population.
ADVICE_STABILITY = f"""
WITH {FEATURES}, {_RANKS}, {SAMPLE_SIZES},
groups AS (SELECT sample_size AS grp FROM sizes UNION ALL SELECT 0),
cells AS (
    SELECT grp, user_id AS id, dim, coalesce(raw, avg(raw) OVER (PARTITION BY grp, dim), 0) AS x
    FROM raw_cells JOIN ranks USING (user_id) JOIN groups ON grp = 0 OR draw_rank <= grp
),
{FINGERPRINTS},
advice AS (SELECT *, {ADVISED_METRIC} AS metric FROM groups LEFT JOIN fingerprints USING (grp))
SELECT
    grp AS sample_size, coalesce(customers, 0) AS customers,
    sparsity, scale_variance, binary_ratio, max_correlation,
    metric, metric = (SELECT metric FROM advice WHERE grp = 0) AS agrees
FROM advice WHERE grp > 0
"""
