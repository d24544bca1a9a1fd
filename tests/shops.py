"""Small shop datasets for tests. All rows, including the corrupted ones, are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Tables = dict[str, pa.Table]

_ID, _TEXT = pa.int64(), pa.string()
_FILE_SCHEMA = {"file_id": _ID, "kind": _TEXT, "file_name": _TEXT, "content": _TEXT}
SCHEMAS = {
    "order_lines": {
        "order_id": _ID,
        "product_id": _ID,
        "add_to_cart_order": pa.int16(),
        "reordered": pa.int8(),
        "ordered_at": pa.timestamp("us", "UTC"),
    },
    "grocery_orders": {
        "order_id": _ID,
        "user_id": _ID,
        "eval_set": _TEXT,
        "order_number": pa.int16(),
        "order_dow": pa.int8(),
        "order_hour_of_day": pa.int8(),
        "days_since_prior_order": pa.float64(),
    },
    "products": {
        "product_id": _ID,
        "product_name": _TEXT,
        "aisle_id": _ID,
        "department_id": _ID,
    },
    "aisles": {"aisle_id": _ID, "aisle": _TEXT},
    "departments": {"department_id": _ID, "department": _TEXT},
    "order_files": _FILE_SCHEMA,
    "catalog_files": _FILE_SCHEMA,
    "customer_pairs": {"pair_id": _ID, "id_a": _ID, "id_b": _ID},
    "anchor_customers": {"entry_id": _ID, "user_id": _ID},
    "customer_uploads": {
        "row_id": _ID,
        "upload_id": _ID,
        "vec": pa.list_(pa.float64()),
    },
}

MAX_INT64_ID = 2**63 - 1
_BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
_LINE_HEADER = "order_id,product_id,reordered"
_ORDER_HEADER = ",".join(SCHEMAS["grocery_orders"])


def tables(**rows: list[tuple]) -> Tables:
    """Build all ten input tables from row tuples. Omitted tables are empty."""
    return {
        name: pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows.get(name, [])], pa.schema(columns)
        )
        for name, columns in SCHEMAS.items()
    }


def read(data_dir: str) -> Tables:
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}


def write(dataset: Tables, output_dir: Path) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, table in dataset.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def lonely() -> Tables:
    """Build a minimal dataset with one customer, one order and one product."""
    return tables(
        order_lines=[(1, 10, 1, 0, _BASE_TIMESTAMP)],
        grocery_orders=[(1, 7, "prior", 1, 0, 9, None)],
        products=[(10, "Apple", 1, 1)],
        aisles=[(1, "fruit")],
        departments=[(1, "produce")],
        customer_pairs=[(1, 7, 7), (2, 7, 8)],
        anchor_customers=[(1, 7)],
        customer_uploads=[(1, 1, [2.0])],
    )


def odd() -> Tables:
    """Build a dataset of data quality edge cases where a third of the customers are identical."""
    orders = [
        (1, 1, "prior", 1, 0, 9, None),
        (2, 1, "prior", 2, 3, 10, 10.0),
        (2, 1, "prior", 2, 3, 10, 10.0),
        (3, 1, "prior", 3, 2, 18, 20.5),
        (4, 1, "train", 4, 0, 8, 5.0),
        (5, -2, "prior", None, None, None, nan),
        (6, -2, "prior", 2, 5, 13, 7.0),
        (7, MAX_INT64_ID, "prior", 1, 6, 20, None),
        (8, 4, "test", 1, 1, 7, None),
        (9, None, "prior", 1, 1, 7, 3.0),
        (10, 5, "Prior", 1, 1, 7, None),
        (11, 5, "prior ", 2, 1, 7, 1.0),
        (12, 5, None, 3, 1, 7, 1.0),
        (13, 5, "", 4, 1, 7, 1.0),
        (14, 5, "train", 5, 1, 7, 2.0),
        (15, 6, "prior", 1, 1, 7, None),
        (16, 8, "prior", 1, 1, 7, None),
        (MAX_INT64_ID, MAX_INT64_ID - 1, "prior", 1, 2, 2, 0.0),
    ]
    lines = [
        *[
            (1, 10, 0),
            (1, 11, 0),
            (2, 10, 1),
            (2, 11, 1),
            (2, 12, 0),
            (3, 10, 1),
            (4, 13, 0),
        ],
        *[
            (4, 10, 1),
            (5, 11, 0),
            (6, 11, 9),
            (6, 13, -1),
            (6, 13, None),
            (6, 13, 0),
            (7, 99, 0),
        ],
        *[
            (9, 10, 1),
            (9, 17, 2),
            (10, 10, 0),
            (11, 10, 0),
            (12, 10, 0),
            (13, 10, 0),
            (14, 14, 0),
        ],
        *[
            (15, None, None),
            (15, None, None),
            (77, 10, 0),
            (None, 10, 0),
            (None, None, None),
        ],
        *[
            (MAX_INT64_ID, 14, 0),
            (MAX_INT64_ID, 15, 0),
            (MAX_INT64_ID, 16, 1),
            (MAX_INT64_ID, MAX_INT64_ID, 0),
            (3, -3, 0),
        ],
    ]
    # Six identical baskets, then a chain where adjacent baskets have Jaccard similarity exactly 0.5.
    baskets = [range(100, 110)] * 6 + [
        range(start, start + 12) for start in range(200, 228, 4)
    ]
    for index, basket in enumerate(baskets):
        orders.append((100 + index, 120 - index, "prior", 1, 0, 12, None))
        lines += [(100 + index, product, int(product % 9 == 0)) for product in basket]
    products = [
        (10, "Organic Apple", 1, 1),
        (10, "Organic Apple", 1, 1),
        (11, "  Whole Milk\\ ", 2, 2),
        (12, "inORGANIC chips", 3, 3),
        (13, '12" Pie, Cherry', 4, 4),
        (14, "ORGANİC crème 🍋", None, 5),
        (15, "NA", 900, 60),
        (16, "", 1, 6),
        (17, None, 1, 7),
        *(
            (product, f"Item {product}", 1, 1 + product % 4)
            for product in range(100, 220)
        ),
    ]
    department_names = [
        "Fresh PRODUCE",
        "dairy",
        "snacks",
        "frozen",
        "snacK",
        None,
        "dairy",
        "unsold",
    ]
    query_ids = [1, -2, MAX_INT64_ID, 4, 6, None, 999, 120, 119, 114, 113]
    return tables(
        order_lines=[
            (*line[:2], 1, line[2], _make_timestamp(n)) for n, line in enumerate(lines)
        ],
        grocery_orders=orders,
        products=products,
        aisles=list(enumerate(["fruit", "milk", None, "fruit"], start=1)),
        departments=list(enumerate(department_names, start=1)),
        order_files=_add_row_numbers(_make_edge_case_order_files()),
        catalog_files=_add_row_numbers(_make_edge_case_catalog_files()),
        customer_pairs=_add_row_numbers(
            [(a, b) for a in query_ids for b in query_ids] + [(1, -2)]
        ),
        anchor_customers=_add_row_numbers([(user_id,) for user_id in [*query_ids, 1]]),
        customer_uploads=_add_row_numbers(_make_edge_case_uploads()),
    )


BUILDERS = {"odd": odd, "lonely": lonely, "empty": tables}


def _add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def _make_timestamp(index: int) -> datetime | None:
    """Return a timestamp around midnight. Some indices give None or a date before 1970."""
    if index % 11 == 3:
        return None
    day = _BASE_TIMESTAMP.replace(year=1969) if index % 13 == 0 else _BASE_TIMESTAMP
    return day + timedelta(days=index // 40, microseconds=index % 2 - 1)


def _make_edge_case_order_files() -> list[tuple]:
    valid_csv = f"{_LINE_HEADER}\n1,10,0\n1,10,0\n2,11,2\n3,12,1\n"
    edge_case_lines = [
        *[
            "1,10,300",
            "1,10,1.0",
            "1,10",
            "1,10,0,0",
            "",
            _LINE_HEADER,
            " 1,10,0",
            "+1,10,0",
            " ",
        ],
        *[
            ",,",
            '"","",""',
            "0001,-0,-128",
            f"{MAX_INT64_ID},1,1",
            f"{MAX_INT64_ID + 1},1,1",
            "١,10,0",
        ],
    ]
    orders = [
        *[
            "1,7,prior,1,0,9,,web",
            '2,7,prior,2,1,9,7.50,"phone, late"',
            "2,8,prior,2,1,9,-1,",
        ],
        *[
            "3,7,prior ,3,1,9,1,NA",
            "4,7,NA,4,1,9,.5,a",
            "5,7,x,5,1,9,1e3,a",
            "6,7,x,40000,1,9,1,a",
        ],
    ]
    return [
        ("order_lines", "a.csv", valid_csv),
        ("order_lines", "a.csv", valid_csv),
        ("order_lines", "b.csv", valid_csv),
        ("order_lines", "a.csv", "\r\n".join([_LINE_HEADER, *edge_case_lines])),
        (
            "order_lines",
            "c.csv",
            '﻿"reordered",note,product_id,order_id\n1,"a,""b""",12,2',
        ),
        ("order_lines", "d.csv", "order_id,product_id,Reordered\n1,10,0\n"),
        ("order_lines", "e.csv", f"\n{valid_csv}"),
        ("order_lines", "f.csv", _LINE_HEADER),
        ("order_lines", "g.csv", "﻿"),
        ("order_lines", "h.csv", ""),
        ("order_lines", "h.csv", None),
        ("order_lines", "h.csv", None),
        ("orders", "h.csv", None),
        ("orders", "i.csv", "\n".join([f"{_ORDER_HEADER},channel", *orders])),
        ("orders", "j.csv", f"{_ORDER_HEADER}\r\n{MAX_INT64_ID},,prior,,,,\r\n"),
    ]


def _make_edge_case_catalog_files() -> list[tuple]:
    long_name = '"' + 'a""b,' * 4000 + '"'
    products = [
        '10,"12"" Pie, Cherry",1,1',
        "11, back\\slash ,2,",
        f"12,{long_name},1,2",
    ]
    products += ['13,"""",1,1', "14,NA,x,1", "15,a,b,1,1", '16,"\\",1,1']
    return [
        ("products", "p.csv", "\n".join([",".join(SCHEMAS["products"]), *products])),
        ("aisles", "a.csv", "aisle,aisle_id\nfruit,1\nfrüit,1\n,2\nlost,\nbad,two\n"),
        (
            "departments",
            "d.csv",
            '﻿department_id,department\r\n1,"oils, herbs"\r\n2,dairy',
        ),
        ("departments", "e.csv", "aisle_id,aisle\n1,fruit\n"),
    ]


def _make_edge_case_uploads() -> list[tuple]:
    vectors_by_case = {
        "unsound only": [
            None,
            [],
            [nan, 1.0],
            [inf, 1.0],
            [-inf, 1.0],
            [None, 1.0],
            [None],
        ],
        "one row": [[1.5, 2.5]],
        "equal rows": [[0.1, 0.7, 0.3]] * 13,
        "tied lengths": [[1.0], [2.0], [1.0, 5.0], [3.0, 2.0], [1.0, 2.0, 3.0], [nan]],
        "zero vectors": [
            [0.0, -0.0],
            [0.0, 0.0],
            [1.0, 0.0],
            [2.0, 0.0],
            [0.0, 3.0],
            [-1.0, 1.0],
        ],
        "far from zero": [[1e6 + n, 1e6 - n * n / 8, 0.1] for n in range(15)],
        "only zeros": [[0.0] * 4] * 3,
    }
    return [
        (upload_id, vec)
        for upload_id, rows in enumerate(vectors_by_case.values())
        for vec in rows
    ]
