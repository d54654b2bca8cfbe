"""Test order line validation."""

import pytest

from ordermart.quality import quarantine
from tests.builders import create_dataframe, line, order
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("broadcast_limit, joined_lines", [(100, 3), (0, 54)])
def test_only_potential_orphan_lines_are_joined(
    spark, monkeypatch, broadcast_limit, joined_lines
):
    join_input_counts = []
    original_salted_join = quarantine.salted_join

    def salted_join_spy(lines, *args):
        join_input_counts.append(lines.count())
        return original_salted_join(lines, *args)

    monkeypatch.setattr(quarantine, "salted_join", salted_join_spy)
    monkeypatch.setattr(
        "ordermart.operators.joins._MAX_BROADCAST_HASHES",
        broadcast_limit,
        raising=False,
    )
    invalid_lines = [
        line("a", "lost"),
        line("b", "o1", product="lost"),
        line("c", "lost", product="lost"),
        line("d", None),
    ]
    lines = create_dataframe(
        spark, "raw_order_items", [*invalid_lines, *[line("sound", "o1")] * 50]
    )
    reference_dfs = create_dataframe(
        spark, "raw_orders", [order("o1")] * 2
    ), create_dataframe(spark, "product_id string", [("p1",), (None,)])
    result_df = quarantine.with_rejection_reason(lines, *reference_dfs).select(
        "order_item_id", "reason"
    )
    expected_reasons = [
        "unknown_order",
        "unknown_product",
        "unknown_order",
        "missing_key",
    ]
    assert_rows_equal(
        result_df, [*zip("abcd", expected_reasons), *[("sound", None)] * 50]
    )
    assert join_input_counts == [joined_lines] * 2
