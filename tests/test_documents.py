"""Tests for exporting orders as JSON documents."""

import json
from datetime import datetime

from ordermart.jobs.documents import explode_order_lines, build_order_documents
from ordermart.sources.json_files import publish_json
from tests.builders import create_dataframe, line, order
from tests.comparison import assert_rows_equal


def export_order_documents(spark, path, orders, lines):
    documents = build_order_documents(
        create_dataframe(spark, "raw_orders", orders),
        create_dataframe(spark, "raw_order_items", lines),
    )
    return publish_json(documents, str(path))


def test_exports_one_json_line_per_order_and_preserves_values(spark, tmp_path):
    path = tmp_path / "orders"
    export_order_documents(spark, path, [order("of an earlier export")], [])
    orders = [
        order("o1"),
        order("o1", delivered=5, customer=None, status=" é\n", at="10:00:00.000123"),
        order(""),
    ]
    lines = [
        line(None, "o1"),
        *[line("a", "o1", product="", price=0.1 + 0.2)] * 2,
        line("b", "unknown"),
    ]
    exported_df = export_order_documents(spark, path, orders, lines)

    json_lines = [
        json_line
        for file in path.glob("*.json")
        for json_line in file.read_bytes().splitlines()
    ]
    empty_order, order_with_lines = sorted(
        map(json.loads, json_lines), key=lambda document: document["order_id"]
    )
    assert empty_order["lines"] == []
    assert (order_with_lines["customer_id"], order_with_lines["order_date"]) == (
        None,
        "2026-01-01T10:00:00.000123Z",
    )
    header = "o1", None, datetime(2026, 1, 1, 10, 0, 0, 123), " é\n", 3
    assert_rows_equal(
        explode_order_lines(exported_df),
        [
            (
                "",
                "c1",
                datetime(2026, 1, 1, 10),
                "completed",
                0,
                0,
                None,
                None,
                None,
                None,
            ),
            (*header, 1, "a", "", 1, 0.1 + 0.2),
            (*header, 2, "a", "", 1, 0.1 + 0.2),
            (*header, 3, None, "p1", 1, 10.0),
        ],
    )


def test_empty_orders_produce_empty_export(spark, tmp_path):
    assert export_order_documents(
        spark, tmp_path / "orders", [], [line("a", "o1")]
    ).isEmpty()
