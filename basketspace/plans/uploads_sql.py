"""DuckDB reference queries for upload statistics and metric recommendations."""

from basketspace.plans.shared_sql import ADVISED_METRIC, FINGERPRINTS, RULE_NO

USABLE_ROWS = """
sound AS (
    SELECT *, len(vec) AS width FROM customer_uploads
    WHERE len(vec) > 0 AND len([x FOR x IN vec IF isfinite(x)]) = len(vec)
),
commonest AS (
    SELECT upload_id, width FROM sound GROUP BY upload_id, width
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY count(*) DESC, width DESC) = 1
),
usable AS (SELECT * FROM sound SEMI JOIN commonest USING (upload_id, width))"""

_STATISTICS = f"""{USABLE_ROWS},
cells AS (
    SELECT upload_id AS grp, row_id AS id, generate_subscripts(vec, 1) AS dim, unnest(vec) AS x
    FROM usable
),
{FINGERPRINTS}"""

# Metric recommendations, excluding the free-text reason column.
UPLOAD_METRICS = f"""
WITH {_STATISTICS}
SELECT
    grp AS upload_id, customers, dimensions::INT AS dimensions,
    sparsity, scale_variance, binary_ratio, max_correlation,
    {RULE_NO} AS rule_no, {ADVISED_METRIC} AS metric
FROM fingerprints
"""

UPLOAD_CORRELATION = f"""
WITH {_STATISTICS}
SELECT grp AS upload_id, dim_a::INT AS dim_a, dim_b::INT AS dim_b, correlation
FROM correlations WHERE dim_a < dim_b
"""
