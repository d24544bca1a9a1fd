"""DuckDB reference queries for the fingerprint and metric recommendation jobs."""

from basketspace.plans.shared_sql import (
    ADVISED_METRIC,
    FINGERPRINTS,
    PRODUCT_CORRELATIONS,
    RULE_NO,
    SETS,
    VECTORS,
)
from basketspace.plans.uploads_sql import UPLOAD_METRICS
from basketspace.settings import METRICS

PROFILE_FINGERPRINT = f"""
WITH {VECTORS}, {FINGERPRINTS}
SELECT
    coalesce(customers, 0) AS customers, 10::BIGINT AS dimensions,
    sparsity, scale_variance, binary_ratio, max_correlation
FROM (SELECT 0 AS grp) LEFT JOIN fingerprints USING (grp)
"""

PURCHASE_FINGERPRINT = f"""
WITH {SETS}, {PRODUCT_CORRELATIONS},
dims AS (
    SELECT *, CASE WHEN buyers < n THEN sqrt(buyers * (1 - buyers / n) / (n - 1)) END AS deviation
    FROM product_buyers
)
SELECT
    (SELECT count(*) FROM sets) AS customers, count(*) AS dimensions,
    avg(1 - buyers / n) AS sparsity, max(deviation) / min(deviation) AS scale_variance,
    avg(1) AS binary_ratio,
    (SELECT max(abs(correlation)) FROM product_correlations) AS max_correlation
FROM dims
"""

# Metric recommendations, excluding the free-text reason column.
RECOMMENDED_METRICS = f"""
SELECT space, {RULE_NO} AS rule_no, {ADVISED_METRIC} AS metric
FROM (
    SELECT 'profile' AS space, * FROM ({PROFILE_FINGERPRINT})
    UNION ALL
    SELECT 'purchase', * FROM ({PURCHASE_FINGERPRINT})
)
"""

# Metric verdicts, excluding the reason column.
METRIC_VERDICTS = f"""
WITH datasets AS (
    SELECT 'profile' AS dataset, * FROM ({PROFILE_FINGERPRINT})
    UNION ALL
    SELECT 'purchase', * FROM ({PURCHASE_FINGERPRINT})
    UNION ALL
    SELECT 'upload:' || upload_id, * EXCLUDE (upload_id, rule_no, metric) FROM ({UPLOAD_METRICS})
),
traits AS (
    SELECT
        dataset, unnest({list(METRICS)}) AS metric, {ADVISED_METRIC} AS advised,
        round(sparsity, 9) >= 0.95 AS sparse, round(binary_ratio, 9) >= 0.4 AS flags,
        round(max_correlation, 9) >= 0.6 AS correlated, round(scale_variance, 9) >= 10 AS unequal
    FROM datasets
)
SELECT
    dataset, metric,
    CASE
        WHEN metric = 'jaccard' AND sparse AND flags THEN 1
        WHEN metric = 'cosine' AND sparse THEN 2
        WHEN metric = 'mahalanobis' AND correlated THEN 3
        WHEN metric = 'manhattan' AND unequal THEN 4
        WHEN metric = 'jaccard' AND flags THEN 5
        WHEN metric = 'euclidean' AND advised = metric THEN 6
    END AS rule_no,
    CASE
        WHEN metric = advised THEN 'recommended'
        WHEN metric = 'euclidean' THEN 'misled'
        WHEN metric = 'manhattan' AND sparse THEN 'zero_sensitive'
        WHEN rule_no IS NOT NULL THEN 'suitable'
        ELSE 'not_indicated'
    END AS verdict
FROM traits
"""
