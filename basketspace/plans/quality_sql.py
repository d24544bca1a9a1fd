"""DuckDB reference queries for the data quality reports."""

from basketspace.plans.shared_sql import BASKET_COLUMNS, LINES

_STAGES = """
with_orders AS (
    SELECT * FROM order_lines LEFT JOIN (SELECT *, 1 AS m1 FROM grocery_orders) USING (order_id)
),
with_products AS (
    SELECT * FROM with_orders LEFT JOIN (SELECT *, 1 AS m2 FROM products) USING (product_id)
),
with_departments AS (
    SELECT * FROM with_products LEFT JOIN (SELECT *, 1 AS m3 FROM departments) USING (department_id)
),
with_lookups AS (
    SELECT * FROM with_departments LEFT JOIN (SELECT *, 1 AS m4 FROM aisles) USING (aisle_id)
)"""

STAGE_SHAPES = f"""
WITH {_STAGES}
SELECT 'order_lines' AS stage, count(*) AS row_count, 3 AS column_count FROM order_lines
UNION ALL SELECT 'orders', count(*), 7 FROM grocery_orders
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'aisles', count(*), 2 FROM aisles
UNION ALL SELECT 'departments', count(*), 2 FROM departments
UNION ALL SELECT 'with_orders', count(*), 9 FROM with_orders
UNION ALL SELECT 'with_products', count(*), 12 FROM with_products
UNION ALL SELECT 'with_lookups', count(*), 14 FROM with_lookups
UNION ALL SELECT 'prior_only', count(*), 13 FROM with_lookups WHERE eval_set = 'prior'
"""

FILTER_AUDIT = f"""
WITH {LINES}
SELECT
    count(*) AS rows_before,
    count(*) FILTER (eval_set = 'prior') AS rows_after,
    rows_before - rows_after AS rows_dropped,
    count(*) FILTER (has_order IS NULL) AS dropped_no_order,
    count(*) FILTER (has_order AND eval_set IS DISTINCT FROM 'prior') AS dropped_other_label
FROM merged
"""


def _join_audit_sql(
    join_name: str, key: str, left_table: str, joined_table: str, match_col: str
) -> str:
    return f"""
SELECT
    '{join_name}' AS merge_name,
    (SELECT count(*) FROM {left_table}) AS rows_in,
    count(*) FILTER ({key} IS NULL) AS null_keys,
    count({key}) FILTER ({match_col} IS NULL) AS orphans,
    count(DISTINCT {key}) FILTER ({match_col} IS NULL) AS orphan_keys,
    count(*) - (SELECT count(*) FROM {left_table}) AS rows_added
FROM {joined_table}"""


JOIN_KEY_AUDIT = f"""
WITH {_STAGES}
{_join_audit_sql("orders", "order_id", "order_lines", "with_orders", "m1")} UNION ALL
{_join_audit_sql("products", "product_id", "with_orders", "with_products", "m2")} UNION ALL
{_join_audit_sql("departments", "department_id", "with_products", "with_departments", "m3")} UNION ALL
{_join_audit_sql("aisles", "aisle_id", "with_departments", "with_lookups", "m4")}
"""


def summary_sql(table: str) -> str:
    return f"""
SELECT
    count(*) AS line_count,
    count(DISTINCT user_id) AS customers,
    count(DISTINCT product_id) AS products,
    avg(reordered) AS reorder_rate,
    (
        SELECT avg(n) FROM (
            SELECT count(DISTINCT order_id) AS n FROM {table}
            WHERE user_id IS NOT NULL GROUP BY user_id
        )
    ) AS avg_orders_per_customer,
    count(DISTINCT department) AS departments
FROM {table}"""


def health_checks_sql(table: str) -> str:
    return f"""
SELECT check_name, observed, if(check_name = 'departments', observed >= 21, observed = 0) AS passed
FROM (
    SELECT
        count(*) - count(user_id) AS null_user_id,
        count(*) - count(order_id) AS null_order_id,
        count(*) - count(product_id) AS null_product_id,
        count(*) - count(reordered) AS null_reordered,
        count(*) FILTER (reordered NOT IN (0, 1)) AS non_binary_reordered,
        count(*) - count(DISTINCT [user_id, order_id, product_id]) AS duplicate_lines,
        count(DISTINCT department) AS departments
    FROM {table}
) UNPIVOT (observed FOR check_name IN (COLUMNS(*)))"""


BASKET_SUMMARY = f"WITH {LINES} {summary_sql('lines')}"
HEALTH_REPORT = f"WITH {LINES} {health_checks_sql('lines')}"

COLUMN_PROFILE = f"""
WITH {LINES},
counted AS (
    SELECT count(*) AS line_count, [
        count(order_id), count(product_id), count(reordered), count(user_id), count(order_number),
        count(order_dow), count(order_hour_of_day),
        count(*) FILTER (NOT isnan(days_since_prior_order)),
        count(product_name), count(aisle_id), count(department_id), count(department), count(aisle)
    ] AS filled
    FROM lines
)
SELECT column_name, column_no, data_type, line_count - filled[column_no] AS null_count
FROM counted, (
    VALUES
        ('order_id', 1, 'bigint'), ('product_id', 2, 'bigint'), ('reordered', 3, 'tinyint'),
        ('user_id', 4, 'bigint'), ('order_number', 5, 'smallint'), ('order_dow', 6, 'tinyint'),
        ('order_hour_of_day', 7, 'tinyint'), ('days_since_prior_order', 8, 'double'),
        ('product_name', 9, 'string'), ('aisle_id', 10, 'bigint'), ('department_id', 11, 'bigint'),
        ('department', 12, 'string'), ('aisle', 13, 'string')
) AS described(column_name, column_no, data_type)
"""

PREVIEW_ROWS = f"""
WITH {LINES}
SELECT {BASKET_COLUMNS} FROM lines
ORDER BY order_id NULLS LAST, product_id NULLS LAST, reordered NULLS LAST LIMIT 5
"""

SPLIT_DISTRIBUTION = """
SELECT eval_set, count(*) AS order_count FROM grocery_orders
WHERE eval_set IS NOT NULL GROUP BY eval_set ORDER BY order_count DESC, eval_set
"""

REORDER_FLAG_VALUES = f"""
WITH {LINES}
SELECT
    reordered, count(*) AS line_count, count(DISTINCT user_id) AS customers,
    reordered IN (0, 1) AS allowed
FROM lines WHERE reordered IS NOT NULL GROUP BY reordered
"""

DUPLICATE_LINES = f"""
WITH {LINES}
SELECT user_id, order_id, product_id, count(*) - 1 AS surplus
FROM lines GROUP BY ALL HAVING count(*) > 1
"""
