"""Tests that incremental and maintenance jobs modify only affected partitions and are safe to interrupt and rerun."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ordermart import files
from ordermart.jobs.incremental import (
    backfill,
    load_delivery,
    read_daily_mart,
    overwrite_fact,
    update_daily_mart,
)
from ordermart.jobs.maintenance import compact, forget_customers
from ordermart.marts.revenue import daily_revenue
from ordermart.plans.facts import order_fact, order_sales
from ordermart.sources import lake
from tests.builders import day, create_dataframe, line, order
from tests.comparison import assert_rows_equal, rows_of
from tests.watching import count_shuffles_with_column, watched_scans, watched_writes


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def orders(spark):
    late_orders = [
        order("late header", 2, delivered=5),
        order("undated", None, delivered=5),
        order("late line", 2, 6),
    ]
    return create_dataframe(
        spark,
        "raw_orders",
        [order("settled", 1, customer="c2"), order("late line", 2), *late_orders],
    )


@pytest.fixture
def lines(spark):
    on_time_lines = [
        line("a", "settled", 2),
        line("b", "late line", 3),
        line("c", "late header", 3),
    ]
    return create_dataframe(
        spark,
        "raw_order_items",
        [*on_time_lines, line("d", "late line", 4), *[line("e", "undated", 5)] * 2],
    )


@pytest.fixture
def fact(spark, tmp_path):
    return lake.order_day_dataset(spark, f"{tmp_path}/fact")


def reopen_dataset(dataset):
    return lake.order_day_dataset(dataset.spark, dataset.path)


def list_partition_files(dataset, day_number: int) -> set[Path]:
    return set(Path(f"{dataset.path}/order_day={day(day_number)}").glob("*.parquet"))


def test_load_catches_up_on_late_arriving_rows_and_is_idempotent(fact, orders, lines):
    assert_rows_equal(
        load_delivery(fact, orders, lines, day(3)),
        [(day(3), day(1), 1, 1), (day(3), day(2), 1, 1)],
    )
    unaffected_files = list_partition_files(fact, 1)
    assert_rows_equal(
        load_delivery(reopen_dataset(fact), orders, lines, day(6)),
        [(day(6), day(2), 4, 5), (day(6), None, 2, 2)],
    )
    assert rows_of(load_delivery(reopen_dataset(fact), orders, lines, day(6))) == []
    assert rows_of(load_delivery(reopen_dataset(fact), orders, lines, day(7))) == []
    assert list_partition_files(fact, 1) == unaffected_files
    assert_rows_equal(
        reopen_dataset(fact).read().drop("order_day"), order_fact(orders, lines)
    )


def test_load_can_start_before_first_sale(fact, orders, lines):
    for day_number in (0, 1):
        assert (
            rows_of(load_delivery(reopen_dataset(fact), orders, lines, day(day_number)))
            == []
        )
    assert rows_of(load_delivery(reopen_dataset(fact), orders, lines, day(2))) == [
        (day(2), day(1), 1, 1)
    ]


def run_interrupted_load(fact, orders, lines, day_number: int):
    """Run a load that crashes after its first file move."""
    original_move = files.move

    def move_then_crash(*args):
        original_move(*args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", move_then_crash)
        load_delivery(fact, orders, lines, day(day_number))


def read_customer_ids_from_files(fact) -> set:
    tables = (
        pq.ParquetFile(path).read()
        for path in Path(fact.path).parent.rglob("*.parquet")
    )
    return {row.get("customer_id") for table in tables for row in table.to_pylist()}


def test_retried_load_preserves_backfills_and_erasures(spark, fact, orders, lines):
    load_delivery(fact, orders, lines, day(4))
    backfill(fact, orders.filter("order_id != 'late line'"), lines, day(2), day(2))
    forget_customers(fact, create_dataframe(spark, "customer_id string", [("c1",)]))
    run_interrupted_load(fact, orders, lines, 5)
    load_delivery(reopen_dataset(fact), orders, lines, day(5))
    expected_df = order_fact(orders.replace("c1", None), lines).filter(
        "order_id != 'late line'"
    )
    assert_rows_equal(reopen_dataset(fact).read().drop("order_day"), expected_df)
    assert read_customer_ids_from_files(fact) == {"c2", None}


def test_erasure_covers_interrupted_rewrite_journal_and_persists_after_rebuild(
    spark, fact, orders, lines
):
    def crash(_):
        raise SimulatedCrash

    overwrite_fact(fact, orders, lines)
    with pytest.raises(SimulatedCrash):
        fact.rewrite(fact.read(), layout=crash)
    forget_customers(
        reopen_dataset(fact), create_dataframe(spark, "customer_id string", [("c2",)])
    )
    assert read_customer_ids_from_files(fact) == {"c1", None}
    overwrite_fact(fact, orders, lines)
    assert read_customer_ids_from_files(fact) == {"c1", None}


def test_load_prunes_unrelated_delivery_partitions(
    spark, fact, orders, lines, tmp_path
):
    def round_trip_parquet(df, name):
        df.write.parquet(f"{tmp_path}/{name}", partitionBy="extract_date")
        return spark.read.parquet(f"{tmp_path}/{name}")

    source_dfs = round_trip_parquet(orders, "orders"), round_trip_parquet(
        lines, "lines"
    )
    for day_number in (3, 4):
        load_delivery(fact, *source_dfs, day(day_number))
    # Corrupt an already loaded delivery so that any attempt to read it fails.
    for path in tmp_path.glob(f"*/extract_date={day(2)}/*.parquet"):
        path.write_bytes(b"unreadable")
    load_delivery(fact, *source_dfs, day(6))
    assert_rows_equal(fact.read().drop("order_day"), order_fact(orders, lines))


def test_interrupted_load_recovers_without_duplicates(fact, orders, lines):
    load_delivery(fact, orders, lines, day(3))
    unaffected_files = list_partition_files(fact, 1)
    run_interrupted_load(fact, orders, lines, 5)
    load_delivery(reopen_dataset(fact), orders, lines, day(6))
    assert list_partition_files(fact, 1) == unaffected_files
    assert_rows_equal(
        reopen_dataset(fact).read().drop("order_day"), order_fact(orders, lines)
    )


def test_backfill_drops_empty_partitions_only_within_date_range(fact, orders, lines):
    overwrite_fact(fact, orders, lines)
    unaffected_files = list_partition_files(fact, 2)
    for _ in range(2):
        backfill(
            reopen_dataset(fact),
            orders.withColumn("order_status", lit("returned")),
            lines,
            day(0),
            day(1),
        )
    assert list_partition_files(fact, 2) == unaffected_files
    assert not Path(f"{fact.path}/order_day={day(1)}").exists()
    assert_rows_equal(
        reopen_dataset(fact).read().drop("order_day"),
        order_fact(orders, lines).filter("order_id != 'settled'"),
    )


def test_backfill_defers_pending_deliveries_to_next_load(fact, orders, lines):
    load_delivery(fact, orders, lines, day(3))
    backfill(fact, orders, lines, day(1), day(2))
    load_delivery(fact, orders, lines, day(6))
    assert_rows_equal(fact.read().drop("order_day"), order_fact(orders, lines))


def test_daily_mart_updates_incrementally_without_double_counting(
    spark, orders, lines, tmp_path
):
    mart = lake.order_day_dataset(spark, f"{tmp_path}/mart")
    update_daily_mart(mart, orders, lines, day(3))
    unaffected_files = list_partition_files(mart, 1)
    for day_number in (5, 6, 6):
        update_daily_mart(reopen_dataset(mart), orders, lines, day(day_number))
    mart_df = read_daily_mart(reopen_dataset(mart), day(6))
    assert list_partition_files(mart, 1) == unaffected_files
    assert_rows_equal(mart_df.drop("action"), daily_revenue(order_sales(orders, lines)))
    assert rows_of(
        mart_df.filter("action != 'unchanged'").select("order_day", "action")
    ) == [(day(2), "updated")]


@pytest.fixture
def fragmented(spark, fact):
    """Write and return rows for three multi-file partitions with duplicates (two dates and null) and a single-file one."""
    batch = [
        (i % 50, order_date)
        for i in range(200)
        for order_date in (day(1), day(2), None)
    ]
    batches = [batch, batch, [*batch, (0, day(3))]]
    for rows in batches:
        fact.append(create_dataframe(spark, "value int, order_day date", rows))
    return [row for rows in batches for row in rows]


def test_compaction_merges_files_and_preserves_duplicates(fact, fragmented):
    unaffected_files = list_partition_files(fact, 3)
    assert_rows_equal(
        compact(reopen_dataset(fact)),
        [(day(1), 3, 1), (day(2), 3, 1), (None, 3, 1), (day(3), 1, 1)],
    )
    assert list_partition_files(fact, 3) == unaffected_files
    assert_rows_equal(fact.read(), fragmented)


def test_compaction_avoids_shuffle_when_partition_fits_in_one_file(
    spark, fact, fragmented, monkeypatch
):
    monkeypatch.setattr(
        "ordermart.jobs.maintenance._PARTITIONS_PER_REWRITE", 2, raising=False
    )
    with watched_writes(spark) as writes:
        assert_rows_equal(compact(fact).select("files_after").distinct(), [(1,)])
    assert count_shuffles_with_column(writes, fact.read().columns[0]) == 0
    assert_rows_equal(fact.read(), fragmented)


def test_compaction_splits_large_partition_into_multiple_files(fact, fragmented):
    compact(
        fact,
        target_bytes=2
        * max(path.stat().st_size for path in list_partition_files(fact, 1)),
    )
    assert len(list_partition_files(fact, 1)) == 2
    assert_rows_equal(fact.read(), fragmented)


def test_compaction_skips_partitions_within_file_count_tolerance(fact, fragmented):
    files_before = list_partition_files(fact, 1)
    compact(
        fact,
        target_bytes=2 * max(path.stat().st_size for path in files_before),
        surplus=0.5,
    )
    assert list_partition_files(fact, 1) == files_before


def test_compaction_recovers_from_crash_during_partition_swap(
    fact, fragmented, monkeypatch
):
    def delete_partition_files_then_crash(*_):
        for path in list_partition_files(fact, 1):
            path.unlink()
        raise SimulatedCrash

    monkeypatch.setattr(fact, "_replace", delete_partition_files_then_crash)
    with pytest.raises(SimulatedCrash):
        compact(fact)
    compact(reopen_dataset(fact))
    assert len(list_partition_files(fact, 1)) == 1
    assert_rows_equal(reopen_dataset(fact).read(), fragmented)


def test_compaction_does_not_scan_staged_output(spark, fact, fragmented):
    with watched_scans(spark) as scans:
        compact(fact)
    assert scans and not any("/_rewrites" in path for path in scans)
    assert len(files.list_directory(spark, f"{fact.path}/order_day={day(1)}")) == 1
    assert_rows_equal(fact.read(), fragmented)


@pytest.mark.parametrize(
    "column_type, partitions", [("date", [day(1), None]), ("int", [-1, 0, None])]
)
def test_compaction_preserves_null_rows_without_adding_rows(
    spark, tmp_path, column_type, partitions
):
    dataset = lake.PartitionedDataset(spark, f"{tmp_path}/rows", "part", column_type)
    rows = [(text, partition) for text in (None, "") for partition in partitions]
    for _ in range(2):
        dataset.append(
            create_dataframe(spark, f"text string, part {column_type}", rows)
        )
    assert_rows_equal(compact(dataset), [(partition, 2, 1) for partition in partitions])
    assert_rows_equal(dataset.read(), rows * 2)


def inject_crash_after(patch, target, func_name: str) -> None:
    original_func = getattr(target, func_name)

    def call_then_crash(*args):
        original_func(*args)
        raise SimulatedCrash

    patch.setattr(target, func_name, call_then_crash)


@pytest.mark.parametrize(
    "step", ["_empty_partitions", "touch", "move", "_move_partitions"]
)
def test_compaction_recovers_from_interrupted_move_without_data_loss_or_duplicates(
    fact, fragmented, step
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_after(patch, fact if hasattr(fact, step) else files, step)
        compact(fact)
    assert_rows_equal(compact(reopen_dataset(fact)).select("files_after"), [(1,)] * 4)
    assert_rows_equal(reopen_dataset(fact).read(), fragmented)


def test_erasure_covers_staged_files_from_interrupted_rewrite(
    spark, fact, orders, lines
):
    overwrite_fact(fact, orders, lines)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_after(patch, fact, "_note_marks")
        fact.rewrite(fact.read(), lake.as_they_lie)
    assert list(Path(fact.path, "_rewrites").rglob("*.parquet"))
    forget_customers(
        reopen_dataset(fact), create_dataframe(spark, "customer_id string", [("c2",)])
    )
    assert read_customer_ids_from_files(fact) == {"c1", None}


def test_empty_rewrite_leaves_partitions_unchanged(fact, fragmented):
    fact.rewrite(fact.read([]), lake.as_they_lie, step="done")
    assert fact.latest_mark("step") == "done"
    assert_rows_equal(reopen_dataset(fact).read(), fragmented)


def test_erasure_rewrites_only_affected_partitions(spark, fact, orders, lines):
    overwrite_fact(fact, orders, lines)
    unaffected_files = list_partition_files(fact, 2)
    erasure_requests_df = create_dataframe(
        spark, "customer_id string", [("c2",), ("c2",), ("never bought",), (None,)]
    )
    assert rows_of(forget_customers(reopen_dataset(fact), erasure_requests_df)) == [
        (day(1), 1, 1)
    ]
    assert rows_of(forget_customers(reopen_dataset(fact), erasure_requests_df)) == []
    assert list_partition_files(fact, 2) == unaffected_files
    assert_rows_equal(
        reopen_dataset(fact).read().drop("order_day"),
        order_fact(orders.replace("c2", None), lines),
    )
