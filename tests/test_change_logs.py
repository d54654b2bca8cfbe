"""Tests for propagating change records to published outputs and the ledger."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from ordermart.marts.ledger import build_ledger_entries
from ordermart.sources.lake import PartitionedDataset
from tests.builders import day, create_dataframe, line, order
from tests.comparison import assert_rows_equal


def make_change_record(
    change_id, order_id, status, ordered_on=1, changed_on=20, kind="upsert"
) -> tuple:
    return (
        change_id,
        datetime(2026, 1, changed_on),
        kind,
        *order(order_id, ordered_on, status=status)[:4],
    )


@pytest.mark.parametrize("changes_per_task", [1, 100])
def test_ledger_posts_each_revenue_adjustment_on_its_change_date(
    spark, changes_per_task
):
    orders = [
        order("o1"),
        order("o1"),
        order("o2", status="cancelled"),
        order("free", None, 2),
        order("no lines"),
    ]
    lines = [
        line("a", "o1", quantity=3, price=0.1),
        line("b", "o2"),
        line("c", "free", price=None),
    ]
    changes = [
        make_change_record(1, "o1", "returned", changed_on=9),
        make_change_record(1, "o1", "returned", changed_on=9),
        make_change_record(2, "o1", "completed", changed_on=5),
        make_change_record(3, "o1", "cancelled", changed_on=10),
        make_change_record(4, "o2", "completed", changed_on=6),
        make_change_record(5, "o2", "cancelled", changed_on=6),
        make_change_record(6, "free", "returned", changed_on=7, kind="delete"),
        make_change_record(7, "no lines", "returned"),
    ]
    tables = {"raw_orders": orders, "raw_order_items": lines, "order_updates": changes}
    entries = build_ledger_entries(
        *(create_dataframe(spark, table, rows) for table, rows in tables.items()),
        changes_per_task,
    )
    assert_rows_equal(
        entries,
        [
            ("o1", None, day(1), "sale", Decimal("0.6")),
            ("o1", 2, day(5), "correction", Decimal("-0.3")),
            ("o1", 1, day(9), "return", Decimal("-0.3")),
            ("o2", 4, day(6), "sale", 10),
            ("o2", 5, day(6), "cancellation", -10),
            ("free", None, None, "sale", 0),
            ("free", 6, day(7), "correction", 0),
        ],
    )
