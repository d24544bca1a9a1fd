"""DuckDB reference queries for the ingestion jobs."""

from basketspace.plans.shared_sql import BASKET_COLUMNS, LINES

BASKET_LINES = f"WITH {LINES} SELECT {BASKET_COLUMNS} FROM lines"

_RECORDS = r"""
needed(kind, name, type) AS (
    VALUES
        ('order_lines', 'order_id', 'bigint'), ('order_lines', 'product_id', 'bigint'),
        ('order_lines', 'reordered', 'tinyint'),
        ('orders', 'order_id', 'bigint'), ('orders', 'user_id', 'bigint'),
        ('orders', 'eval_set', 'text'), ('orders', 'order_number', 'smallint'),
        ('orders', 'order_dow', 'tinyint'), ('orders', 'order_hour_of_day', 'tinyint'),
        ('orders', 'days_since_prior_order', 'double'),
        ('products', 'product_id', 'bigint'), ('products', 'product_name', 'text'),
        ('products', 'aisle_id', 'bigint'), ('products', 'department_id', 'bigint'),
        ('aisles', 'aisle_id', 'bigint'), ('aisles', 'aisle', 'text'),
        ('departments', 'department_id', 'bigint'), ('departments', 'department', 'text')
),
files AS (SELECT * FROM order_files UNION ALL SELECT * FROM catalog_files),
text_lines AS (
    SELECT kind, file_id, unnest(parts) AS raw_line, generate_subscripts(parts, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM files
    )
),
split_lines AS (
    SELECT *, [
        nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM text_lines
),
readable AS (
    SELECT kind, file_id, fields AS header FROM split_lines JOIN needed USING (kind)
    WHERE line_no = 1 GROUP BY ALL HAVING bool_and(list_contains(fields, name))
),
record_lines AS (
    SELECT * FROM split_lines JOIN readable USING (kind, file_id)
    WHERE line_no > 1 AND raw_line <> ''
),
records AS (
    SELECT
        kind, file_id, line_no, raw_line, header, fields,
        CASE
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN bool_or(v IS NOT NULL AND NOT CASE
                WHEN type = 'text' THEN true
                WHEN type = 'double' THEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
                WHEN NOT regexp_full_match(v, '-?[0-9]+') THEN false
                WHEN type = 'tinyint' THEN try_cast(v AS TINYINT) IS NOT NULL
                WHEN type = 'smallint' THEN try_cast(v AS SMALLINT) IS NOT NULL
                ELSE try_cast(v AS BIGINT) IS NOT NULL
            END) THEN 'bad_value'
        END AS reason
    FROM (
        SELECT *, fields[list_position(header, name)] AS v
        FROM record_lines JOIN needed USING (kind)
    )
    GROUP BY kind, file_id, line_no, raw_line, header, fields
)"""


def _accepted_records_sql(kind: str, **column_types: str) -> str:
    columns = (
        f"fields[list_position(header, '{c}')]::{sql_type} AS {c}"
        for c, sql_type in column_types.items()
    )
    accepted_sql = f"SELECT * FROM records WHERE kind = '{kind}' AND reason IS NULL"
    return f"(WITH sound AS MATERIALIZED ({accepted_sql}) SELECT file_id, {', '.join(columns)} FROM sound)"


_ORDER_LINES = _accepted_records_sql(
    "order_lines", order_id="BIGINT", product_id="BIGINT", reordered="TINYINT"
)
_ORDERS = _accepted_records_sql(
    "orders",
    order_id="BIGINT",
    user_id="BIGINT",
    eval_set="TEXT",
    order_number="SMALLINT",
    order_dow="TINYINT",
    order_hour_of_day="TINYINT",
    days_since_prior_order="DOUBLE",
    channel="TEXT",
)
_PRODUCTS = _accepted_records_sql(
    "products",
    product_id="BIGINT",
    product_name="TEXT",
    aisle_id="BIGINT",
    department_id="BIGINT",
    channel="TEXT",
)
_AISLES = _accepted_records_sql("aisles", aisle_id="BIGINT", aisle="TEXT")
_DEPARTMENTS = _accepted_records_sql(
    "departments", department_id="BIGINT", department="TEXT"
)

DELIVERED_ORDER_LINES = f"WITH {_RECORDS} SELECT * FROM {_ORDER_LINES}"
DELIVERED_ORDERS = f"WITH {_RECORDS} SELECT * FROM {_ORDERS}"
DELIVERED_PRODUCTS = f"WITH {_RECORDS} SELECT * FROM {_PRODUCTS}"

DELIVERED_LOOKUPS = f"""
WITH {_RECORDS}
SELECT 'aisles' AS kind, aisle_id AS lookup_id, aisle AS lookup_name FROM {_AISLES}
UNION ALL
SELECT 'departments', department_id, department FROM {_DEPARTMENTS}
"""

DELIVERED_BASKET_LINES = f"""
WITH {_RECORDS}
SELECT {BASKET_COLUMNS}
FROM {_ORDER_LINES}
JOIN {_ORDERS} USING (order_id)
LEFT JOIN {_PRODUCTS} USING (product_id)
LEFT JOIN {_DEPARTMENTS} USING (department_id)
LEFT JOIN {_AISLES} USING (aisle_id)
WHERE eval_set = 'prior'
"""

REJECTED_RECORDS = f"""
WITH {_RECORDS}
SELECT kind, file_id, line_no, reason, raw_line FROM records WHERE reason IS NOT NULL
"""

FILE_AUDIT = f"""
WITH {_RECORDS},
counts AS (
    SELECT kind, file_id, count(*) - count(reason) AS good, count(reason) AS bad
    FROM records GROUP BY ALL
)
SELECT
    kind, file_id,
    CASE
        WHEN coalesce(content, '') = '' THEN 'empty'
        WHEN header IS NULL THEN 'bad_header'
        ELSE 'ok'
    END AS status,
    coalesce(good, 0) AS accepted, coalesce(bad, 0) AS rejected,
    file_id > min(file_id) OVER (PARTITION BY kind, file_name, content) AS redelivered
FROM files LEFT JOIN readable USING (kind, file_id) LEFT JOIN counts USING (kind, file_id)
"""
