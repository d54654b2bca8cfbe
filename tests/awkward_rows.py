"""Edge-case rows for each raw table. All people, addresses and malformed files are synthetic test data."""

from datetime import date, datetime

import pyarrow as pa

_MARCH_2 = date(2026, 3, 2)
_MARCH_9 = date(2026, 3, 9)
_LAST = date(2026, 4, 2)
_NOON = datetime(2026, 3, 1, 12)
_LATER = datetime(2026, 3, 20)

_EDGE_CASE_ROWS = {
    "raw_customers": [
        (None, None, None, None, None, None),
        ("c-empty", None, None, None, None, None),
        ("c-twice", None, "Roe", "first@example.com", "Norland", "2024-01-01"),
        (
            "c-twice",
            "Zoë",
            "Roe",
            "  ZOË@Example.COM\t ",
            "Norland ",
            " 2026-03-05T23:30:00-08:00 ",
        ),
        ("c-twice", "😀", "Roe", "link@example.com", None, "2026-02-30"),
        ("C-TWICE", 'A "B", C', "", "LINK@example.com ", "", "2026-3"),
        ("c-gone", "Gus", "Poe", "no address", "Norland", "31/03/2026 10:15"),
    ],
    "raw_products": [
        (None, None, None, None),
        (None, "No id", "Toys", 3.0),
        (None, "No id either", "Toys", 4.0),
        ("p-half", "Half cent", "Toys", 0.005),
        ("p-less", "Under half a cent", "Toys", 0.004),
        ("p-tie", 'Line\r\nbreak, "quote" \\', None, 1.005),
        ("p-twice", "A broken copy", "Books", -1.0),
        ("p-twice", "The sound copy", "Books", 9.99),
        ("p-top", "Dearest", "books", 99999999.994),
        ("p-over", "Too dear", "Books", 99999999.995),
        ("p-nan", "Not a number", "Books", float("nan")),
        ("p-inf", "", "Books", float("inf")),
    ],
    "raw_orders": [
        (None, None, None, None, _MARCH_2),
        (None, "c-twice", "2026-03-01 10:00:00", "completed", _MARCH_2),
        ("o-copy", "c-twice", "2026-03-01 12:00:00", "completed", _MARCH_2),
        ("o-copy", "c-twice", "2026-03-01 12:00:00", "completed", _LAST),
        ("o-moved", "c-twice", "2026-02-28T23:59:59.999999Z", "completed", _MARCH_2),
        ("o-moved", "C-TWICE", "2026-03-01T01:00:00+02:00", "completed", _MARCH_2),
        ("o-moved", None, "2026-3-8 2:30", "completed", _MARCH_9),
        ("o-moved", "c-twice", "2026-03-08", "returned", _MARCH_9),
        ("o-undated", "c-gone", "2026-02-30", "completed", _LAST),
        ("o-padded", "c-gone", "2026-03-01 10:00:00", "completed ", _MARCH_2),
        ("o-upper", "c-gone", "2026-03-01 10:30:00", "Completed", _MARCH_2),
        ("o-unpriced", "c-unknown", "2025-12-20 00:00:00", "completed", _MARCH_2),
        ("o-refund", "c-gone", "2025-12-24 23:59:59", "completed", _MARCH_2),
        ("o-no-lines", "c-empty", "2026-04-05 09:00:00", "completed", _LAST),
    ],
    "raw_order_items": [
        (None, None, None, None, None, _MARCH_2),
        (None, None, None, None, None, _LAST),
        ("i-1", "o-copy", "p-tie", 3, 0.1, _MARCH_2),
        ("i-1", "o-copy", "p-tie", 3, 0.1, _MARCH_9),
        ("i-1", "o-copy", "p-tie", 2, 0.1, _MARCH_9),
        ("i-2", "o-copy", "p-over", 100, 99999999.995, _MARCH_2),
        ("i-3", "o-moved", "p-twice", 1, 9.9949, _MARCH_2),
        ("i-4", "o-moved", "p-half", 0, 0.005, _LAST),
        (None, "o-moved", None, 2, 0.0, _MARCH_2),
        ("i-5", "o-undated", "p-unknown", 2, 5.0, _MARCH_2),
        ("i-6", "o-unpriced", "p-top", None, 5.0, _MARCH_2),
        ("i-7", "o-refund", "p-twice", -1, 0.005, _MARCH_2),
        ("i-8", "o-padded", "p-twice", 1, None, _MARCH_2),
        ("i-9", "o-new", "p-twice", 1, 7.0, _MARCH_2),
    ],
    "customer_updates": [
        (
            900001,
            _NOON,
            "upsert",
            None,
            "No",
            "Key",
            "nobody@example.com",
            "Norland",
            None,
        ),
        (
            900002,
            _LATER,
            "upsert",
            "c-twice",
            "Back",
            None,
            "zoë@example.com\t",
            "Southmark",
            "unknown",
        ),
        (
            900003,
            _NOON,
            "upsert",
            "c-twice",
            "Overruled",
            None,
            "gone@example.com",
            "Eastmark",
            None,
        ),
        (900004, _NOON, "delete", "c-twice", None, None, None, None, None),
        (900004, _NOON, "delete", "c-twice", None, None, None, None, None),
        (900005, _NOON, "upsert", "c-empty", "Only a name", None, None, None, None),
        (900006, _NOON, "delete", "c-never", None, None, None, None, None),
        (900007, _LATER, "delete", "c-gone", None, None, None, None, None),
    ],
    "product_updates": [
        (900001, _NOON, "upsert", None, "No key", "Toys", 1.0),
        (900002, _NOON, "upsert", "p-tie", "Overruled", None, 2.0),
        (900003, _NOON, "upsert", "p-tie", "At the order's instant", None, 3.3333),
        (900004, _LATER, "upsert", "p-twice", "The sound copy", "Books", 9.994),
        (900005, _NOON, "delete", "p-twice", None, None, None),
        (900006, _NOON, "upsert", "p-half", "Half cent", "Toys", 0.004),
        (900007, _NOON, "upsert", "p-less", "Now listed", "Toys", 1.0),
    ],
    "order_updates": [
        (900001, _NOON, "upsert", None, "c-twice", "2026-02-10 10:00:00", "completed"),
        (
            900002,
            _LATER,
            "upsert",
            "o-copy",
            "c-twice",
            "2026-02-10 10:00:00",
            "completed",
        ),
        (
            900003,
            _NOON,
            "upsert",
            "o-copy",
            "c-twice",
            "2026-03-01 12:00:00",
            "returned",
        ),
        (900004, _NOON, "delete", "o-refund", None, None, None),
        (900005, _NOON, "upsert", "o-new", None, "2026-02-11", "completed"),
        (900006, _NOON, "upsert", "o-undated", None, None, None),
    ],
    "drop_files": [
        (
            "odd a+b%/orders.csv",
            "orders",
            _LAST,
            '\ufeffORDER_STATUS,"order_id"\r\n\r\ncompleted,"x,""1"""\r\n',
        ),
        (
            "odd/order_items.csv",
            "order_items",
            _LAST,
            'order_id,quantity,unit_price\n"x,""1""",-2,.5\n,,\nx\nx,1,2,3',
        ),
        (
            "odd/order_items-2.csv",
            "order_items",
            _LAST,
            "quantity,unit_price\n2147483648,1\n1.5,NaN\n+3,$1\n",
        ),
        (
            "odd/products.csv",
            "products",
            _LAST,
            'product_id,product_id,product_name\na,b,"two\n\nlines\\"\nc,d,"cut',
        ),
        ("odd/customers.csv", "customers", _LAST, "\n\n"),
        ("odd/orders.csv", "orders", _LAST, ""),
        ("é" * 100 + "/orders.csv", "orders", _LAST, "order_id\nlong path"),
        ("odd/notes.csv", "notes", _LAST, "order_date\n2026-02-30\n"),
    ],
}


def with_edge_case_rows(table_name: str, table: pa.Table) -> pa.Table:
    """Return a raw table with its edge-case rows appended."""
    edge_cases = [
        dict(zip(table.column_names, row, strict=True))
        for row in _EDGE_CASE_ROWS[table_name]
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)])
