"""DuckDB reference queries for the feature jobs."""

from basketspace.plans.loading_sql import DELIVERED_BASKET_LINES
from basketspace.plans.shared_sql import (
    COVARIANCES,
    FEATURES,
    FEATURES_OF_LINES,
    FINGERPRINTS,
    LINES,
    PRODUCT_CORRELATIONS,
    SETS,
    VECTORS,
    labelled_lines,
)
from basketspace.settings import DEFAULT_FEATURES

CUSTOMER_FEATURES = f"WITH {FEATURES} SELECT * FROM features"

DELIVERED_FEATURES = f"""
WITH lines AS ({DELIVERED_BASKET_LINES}), {FEATURES_OF_LINES} SELECT * FROM features
"""

_OLD_AND_NEW_LINES = labelled_lines("'prior', 'train'")

REFRESHED_FEATURES = f"""
WITH {_OLD_AND_NEW_LINES}, {FEATURES_OF_LINES}
SELECT * FROM features JOIN (
    SELECT
        user_id,
        CASE
            WHEN bool_and(eval_set = 'train') THEN 'inserted'
            WHEN bool_and(eval_set = 'prior') THEN 'unchanged'
            ELSE 'updated'
        END AS change_kind
    FROM lines GROUP BY user_id
) USING (user_id)
"""

CATEGORY_SPREAD = f"""
WITH {LINES}
SELECT user_id, count(DISTINCT department) AS category_spread
FROM lines WHERE user_id IS NOT NULL GROUP BY user_id
"""

PURCHASE_SETS = f"""
WITH {SETS}
SELECT user_id, size AS product_count, array_to_string(items, ',') AS product_ids FROM sets
"""

_SCORE_COLUMNS = ", ".join(
    f"max(z) FILTER (feature = '{f}') AS {f}" for f in DEFAULT_FEATURES
)

STANDARDIZED_FEATURES = f"""
WITH {VECTORS},
scores AS (
    SELECT
        user_id, feature,
        if(min(x) OVER w < max(x) OVER w, (x - avg(x) OVER w) / stddev_samp(x) OVER w, 0) AS z
    FROM cells WINDOW w AS (PARTITION BY dim)
)
SELECT user_id, {_SCORE_COLUMNS} FROM scores GROUP BY user_id
"""

FEATURE_STATISTICS = f"""
WITH {VECTORS}
SELECT
    feature, count(x) - count(raw) AS null_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_samp(x) AS std_dev, avg((x = 0)::INT) AS zero_share,
    bool_and(x IN (0, 1)) AS is_binary
FROM feature_names LEFT JOIN cells USING (feature) GROUP BY feature
"""

FEATURE_CORRELATION = f"""
WITH {VECTORS}, {FINGERPRINTS}
SELECT feature_a, feature_b, correlation
FROM (SELECT * FROM feature_names a(feature_a, dim_a), feature_names b(feature_b, dim_b))
LEFT JOIN correlations USING (dim_a, dim_b)
"""

REGULARIZED_COVARIANCE = f"""
WITH {VECTORS}, {COVARIANCES}
SELECT feature_a, feature_b, coalesce(covariance, if(feature_a = feature_b, 1e-5, 0)) AS covariance
FROM (SELECT feature_a, feature_b FROM feature_names a(feature_a), feature_names b(feature_b))
LEFT JOIN covariances USING (feature_a, feature_b)
"""

PRODUCT_CORRELATION = (
    f"WITH {SETS}, {PRODUCT_CORRELATIONS} SELECT * FROM product_correlations"
)
