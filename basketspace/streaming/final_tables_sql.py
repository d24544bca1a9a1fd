"""DuckDB reference queries for the streaming output tables after all input has been processed.

The streamed basket lines and features match the batch outputs, so they reuse the batch queries.
"""

from basketspace.plans.loading_sql import DELIVERED_ORDER_LINES
from basketspace.plans.shared_sql import draw_order
from basketspace.plans.uploads_sql import UPLOAD_METRICS

DISTINCT_FILE_LINES = f"""
SELECT file_name, order_id, product_id, reordered
FROM ({DELIVERED_ORDER_LINES}) JOIN (
    SELECT min(file_id) AS file_id, file_name FROM order_files
    WHERE kind = 'order_lines' GROUP BY file_name, content
) USING (file_id)
"""

ORDER_STATES = """
SELECT
    order_id, user_id, eval_set, coalesce(n, 0) AS line_count,
    CASE WHEN n IS NULL THEN 'no_lines' WHEN known THEN 'matched' ELSE 'no_order' END AS status
FROM (SELECT DISTINCT order_id, user_id, eval_set, true AS known FROM grocery_orders)
FULL JOIN (
    SELECT order_id, count(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
) USING (order_id)
"""

DAILY_HEALTH = """
SELECT
    make_timestamp(epoch_us(ordered_at))::DATE AS order_day,
    count(*) AS line_count,
    count(*) - count(order_id) AS null_order_id,
    count(*) - count(product_id) AS null_product_id,
    count(*) - count(reordered) AS null_reordered,
    count(*) FILTER (reordered NOT IN (0, 1)) AS non_binary,
    count(*) - count(DISTINCT [order_id, product_id]) AS duplicate_lines,
    null_order_id + null_product_id + null_reordered + non_binary + duplicate_lines = 0 AS passed
FROM order_lines GROUP BY order_day
"""

PURCHASE_TIMES = """
SELECT user_id, product_id, min(ordered_at) AS first_bought_at, max(ordered_at) AS last_bought_at
FROM order_lines JOIN grocery_orders USING (order_id)
WHERE eval_set = 'prior' AND user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
"""

SAMPLED_HISTORIES = f"""
SELECT user_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM order_lines JOIN (SELECT DISTINCT * FROM grocery_orders) USING (order_id)
WHERE eval_set = 'prior' AND user_id IS NOT NULL
GROUP BY user_id ORDER BY {draw_order()} LIMIT 50000
"""

CURRENT_UPLOAD_METRICS = f"SELECT * EXCLUDE (rule_no) FROM ({UPLOAD_METRICS})"
