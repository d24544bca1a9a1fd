"""Shared fragments of the DuckDB reference queries that define each job's default output.

The queries favour readability over scalability. Most constants hold one or more common table
expressions (CTEs) over views named after the input tables.
"""

from basketspace.settings import DEFAULT_FEATURES

BASKET_COLUMNS = """
    order_id, product_id, reordered, user_id, order_number, order_dow, order_hour_of_day,
    days_since_prior_order, product_name, aisle_id, department_id, department, aisle"""

SAMPLE_SIZES = "sizes(sample_size) AS (VALUES (50), (500), (5000), (50000))"


def draw_order(seed: str = "42") -> str:
    return f"md5({seed} || ':' || user_id), user_id"


def labelled_lines(eval_sets: str) -> str:
    """Build the CTEs ``merged`` (all five tables joined) and ``lines`` (rows in ``eval_sets``)."""
    return f"""
merged AS (
    SELECT * FROM order_lines
    LEFT JOIN (SELECT *, true AS has_order FROM grocery_orders) USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN departments USING (department_id)
    LEFT JOIN aisles USING (aisle_id)
),
lines AS (SELECT * FROM merged WHERE eval_set IN ({eval_sets}))"""


LINES = labelled_lines("'prior'")


def _contains_word_sql(column: str, word: str) -> str:
    pattern = "".join(f"[{letter}{letter.upper()}]" for letter in word)
    return f"coalesce(regexp_matches({column}, '{pattern}'), false)::INT"


FEATURES_OF_LINES = f"""
gaps AS (
    SELECT user_id, avg(gap) FILTER (NOT isnan(gap)) AS gap
    FROM (SELECT user_id, min(days_since_prior_order) AS gap FROM lines GROUP BY user_id, order_id)
    GROUP BY user_id
),
features AS (
    SELECT
        user_id,
        count(DISTINCT order_id) AS total_orders,
        count(*) / count(DISTINCT order_id) AS avg_basket_size,
        avg(reordered) AS reorder_rate,
        any_value(gap) AS avg_days_between_orders,
        avg({_contains_word_sql("product_name", "organic")}) AS organic_ratio,
        max({_contains_word_sql("department", "produce")}) AS produce_flag,
        max({_contains_word_sql("department", "dairy")}) AS dairy_flag,
        max({_contains_word_sql("department", "snack")}) AS snack_flag,
        max({_contains_word_sql("department", "frozen")}) AS frozen_flag,
        count(DISTINCT product_id) AS unique_products_count
    FROM lines JOIN gaps USING (user_id)
    GROUP BY user_id
)"""

# ``raw_cells``: features in long format, one row per customer and feature.
FEATURES = f"""{LINES}, {FEATURES_OF_LINES},
feature_names AS (SELECT unnest({list(DEFAULT_FEATURES)}) AS feature, unnest(range(1, 11)) AS dim),
raw_cells AS (
    SELECT user_id, dim, feature, [{", ".join(DEFAULT_FEATURES)}][dim]::DOUBLE AS raw
    FROM features, feature_names
)"""

# ``cells``: ``raw_cells`` with nulls imputed; ``vectors``: one feature vector per customer.
VECTORS = f"""{FEATURES},
cells AS (
    SELECT *, 0 AS grp, user_id AS id, coalesce(raw, avg(raw) OVER (PARTITION BY dim), 0) AS x
    FROM raw_cells
),
vectors AS (SELECT user_id, list(x ORDER BY dim) AS vec FROM cells GROUP BY user_id)"""

COVARIANCES = """
covariances AS (
    SELECT
        a.dim AS i, b.dim AS j, a.feature AS feature_a, b.feature AS feature_b,
        coalesce(covar_samp(a.x, b.x), 0) + if(a.dim = b.dim, 1e-5, 0) AS covariance
    FROM cells a JOIN cells b USING (user_id)
    GROUP BY a.dim, b.dim, a.feature, b.feature
)"""

# ``points``: each vector and its Gram-Schmidt whitened form. Requires WITH RECURSIVE.
POINTS = f"""{VECTORS}, {COVARIANCES},
eliminated(step, matrix) AS (
    SELECT 1, list(entries ORDER BY i)
    FROM (SELECT i, list(covariance ORDER BY j) AS entries FROM covariances GROUP BY i)
    UNION ALL
    SELECT step + 1, [
        [matrix[i][j] - matrix[i][step] * matrix[step][j] / matrix[step][step]
         FOR j IN range(1, 11)]
        FOR i IN range(1, 11)
    ]
    FROM eliminated WHERE step < 10
),
pivot_rows AS MATERIALIZED (SELECT step, matrix[step] AS entries FROM eliminated),
whitening(step, user_id, vec, rest, white) AS (
    SELECT 1, user_id, vec, vec, []::DOUBLE[] FROM vectors
    UNION ALL
    SELECT
        step + 1, user_id, vec,
        [rest[i] - rest[step] * entries[i] / entries[step] FOR i IN range(1, 11)],
        list_append(white, rest[step] / sqrt(entries[step]))
    FROM whitening JOIN pivot_rows USING (step)
),
points AS MATERIALIZED (
    SELECT user_id, vec, white, [(x <> 0)::DOUBLE FOR x IN vec] AS flags
    FROM whitening WHERE step = 11
)"""

_SHARED_FLAGS = "list_dot_product(a.flags, b.flags)"
_DIFFERING_FLAGS = "round(list_distance(a.flags, b.flags) ** 2)"

# Distance expressions for rows ``a`` and ``b`` of ``points``. A profile is never all zeros.
PROFILE_METRICS = {
    "euclidean": "list_distance(a.vec, b.vec)",
    "manhattan": " + ".join(f"abs(a.vec[{i}] - b.vec[{i}])" for i in range(1, 11)),
    "cosine": "greatest(list_cosine_distance(a.vec, b.vec), 0)",
    "jaccard": f"{_DIFFERING_FLAGS} / ({_DIFFERING_FLAGS} + {_SHARED_FLAGS})",
    "mahalanobis": "list_distance(a.white, b.white)",
}

SETS = """
bought AS (
    SELECT DISTINCT user_id, product_id FROM order_lines JOIN grocery_orders USING (order_id)
    WHERE eval_set = 'prior' AND user_id IS NOT NULL AND product_id IS NOT NULL
),
sets AS (
    SELECT user_id, count(*) AS size, list(product_id ORDER BY product_id) AS items
    FROM bought GROUP BY user_id
)"""

# Distance expressions for two sets of sizes ``p`` and ``q`` with intersection size ``shared``.
SET_METRICS = {
    "euclidean": "sqrt(p + q - 2 * shared)",
    "manhattan": "(p + q - 2 * shared)::DOUBLE",
    "cosine": "1 - shared / sqrt(p * q)",
    "jaccard": "1 - shared / (p + q - shared)",
}

PRODUCT_CORRELATIONS = """
product_buyers AS (
    SELECT product_id, count(*)::DOUBLE AS buyers, (SELECT count(*) FROM sets) AS n
    FROM bought GROUP BY product_id
),
common AS (SELECT * FROM product_buyers WHERE buyers * 100 >= n),
common_cells AS (SELECT * FROM bought SEMI JOIN common USING (product_id)),
together AS (
    SELECT a.product_id AS low, b.product_id AS high, count(*) AS joint
    FROM common_cells a JOIN common_cells b USING (user_id) GROUP BY ALL
),
product_correlations AS (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, coalesce(joint, 0) AS both_buyers,
        (a.n * both_buyers - a.buyers * b.buyers)
            / nullif(sqrt(a.buyers * (a.n - a.buyers) * b.buyers * (a.n - b.buyers)), 0)
            AS correlation
    FROM common a JOIN common b ON a.product_id < b.product_id
    LEFT JOIN together ON low = a.product_id AND high = b.product_id
)"""

# ``correlations`` and ``fingerprints`` per ``grp``, computed from ``cells(grp, id, dim, x)``.
FINGERPRINTS = """
dims AS (
    SELECT
        grp, dim, count(*) AS n, avg((x = 0)::INT) AS zero_share, bool_and(x IN (0, 1)) AS is_flag,
        CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS deviation
    FROM cells GROUP BY grp, dim
),
varying_cells AS (
    SELECT grp, id, dim, x FROM cells JOIN dims USING (grp, dim) WHERE deviation IS NOT NULL
),
correlations AS (
    SELECT grp, a.dim AS dim_a, b.dim AS dim_b, corr(a.x, b.x) AS correlation
    FROM varying_cells a JOIN varying_cells b USING (grp, id) GROUP BY ALL
),
fingerprints AS (
    SELECT * FROM (
        SELECT
            grp, max(n) AS customers, count(*) AS dimensions, avg(zero_share) AS sparsity,
            max(deviation) / min(deviation) AS scale_variance, avg(is_flag::INT) AS binary_ratio
        FROM dims GROUP BY grp
    )
    LEFT JOIN (
        SELECT grp, max(abs(correlation)) AS max_correlation
        FROM correlations WHERE dim_a < dim_b GROUP BY grp
    ) USING (grp)
)"""

RULE_NO = """
    CASE
        WHEN round(sparsity, 9) >= 0.95 AND round(binary_ratio, 9) >= 0.4 THEN 1
        WHEN round(sparsity, 9) >= 0.95 THEN 2
        WHEN round(max_correlation, 9) >= 0.6 THEN 3
        WHEN round(scale_variance, 9) >= 10 THEN 4
        WHEN round(binary_ratio, 9) >= 0.4 THEN 5
        ELSE 6
    END"""
ADVISED_METRIC = f"['jaccard', 'cosine', 'mahalanobis', 'manhattan', 'jaccard', 'euclidean'][{RULE_NO}]"
