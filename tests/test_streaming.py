"""Streaming job tests. Each job is restarted between batches and replays one to simulate a crash before commit."""

from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart.streaming.ingest import CatalogUpsert, DropIngest, LineDeduplication
from ordermart.streaming.launch import launch
from ordermart.streaming.marts import DailyRevenueStream, WeeklyLeaderboard
from ordermart.streaming.matching import FactStream, MissingLineAlerts
from ordermart.streaming.monitoring import OrderRateWindows, OrderSessions
from ordermart.streaming.runtime import DateIndexedBatchLog
from tests.builders import create_arrow_table, day, create_dataframe, line, order
from tests.comparison import assert_rows_equal, rows_of


class StreamingTestHarness:
    """Manage the landing directory, static tables and working directory of one streaming job."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.landing = base_dir / "landing"
        self._fixed = base_dir / "fixed"
        self.home = str(base_dir / "job")
        self._file_numbers = count()

    def fix(self, **tables):
        self._fixed.mkdir()
        for table, rows in tables.items():
            pq.write_table(
                create_arrow_table(table, rows), self._fixed / f"{table}.parquet"
            )

    def run(self, job_name: str, **tables):
        """Write rows to the landing directory and run the job from its checkpoint until all input is processed."""
        for table, rows in tables.items():
            (self.landing / table).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(table, rows),
                self.landing / table / f"{next(self._file_numbers)}.parquet",
            )
        for query in launch(
            self.spark, job_name, str(self.landing), str(self._fixed), self.home
        ):
            query.awaitTermination()

    def repeat_last_batch(self, job_name: str):
        for commits_dir in Path(self.home).glob("checkpoints/*/commits"):
            last_batch_id = max(
                (path.name for path in commits_dir.glob("[0-9]*")),
                key=int,
                default="none",
            )
            for path in [
                *commits_dir.glob(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ]:
                path.unlink()
        self.run(job_name)


@pytest.fixture
def shop(spark, tmp_path):
    return StreamingTestHarness(spark, tmp_path)


def at(time_str: str) -> datetime:
    return datetime.fromisoformat(f"{day(1)} {time_str}")


def test_each_dropped_file_is_ingested_once(spark, shop):
    csv_by_branch = {
        "a": "order_id,order_date\no1,2026-01-01 10:00\n",
        "b": "ORDER_STATUS,order_id\r\nreturned,o1\r\n",
    }
    for branch, content in csv_by_branch.items():
        (shop.landing / "drops" / branch).mkdir(parents=True)
        (shop.landing / "drops" / branch / "orders.csv").write_text(content)
        shop.run("drop-ingest")
    shop.repeat_last_batch("drop-ingest")
    expected = [
        ("a/orders.csv", "o1", None, at("10:00"), None),
        ("b/orders.csv", "o1", None, None, "returned"),
    ]
    assert_rows_equal(DropIngest(spark, shop.home).records("orders"), expected)
    assert rows_of(DropIngest(spark, shop.home).records("products")) == []


def test_lines_are_deduplicated_regardless_of_lateness(spark, shop):
    null_fields = (None,) * 5
    shop.run(
        "line-dedupe",
        raw_order_items=[
            line("a", "o1", 3),
            line("a", "o1", 2),
            (*null_fields, day(2)),
        ],
    )
    shop.run(
        "line-dedupe",
        raw_order_items=[
            line("a", "o1", 900),
            line("a", "o2", 900),
            (*null_fields, day(900)),
        ],
    )
    shop.repeat_last_batch("line-dedupe")
    expected = [line("a", "o1", 2), line("a", "o2", 900), (*null_fields, day(2))]
    assert_rows_equal(LineDeduplication(spark, shop.home).lines(), expected)


def test_catalog_upsert_applies_latest_change_per_product(spark, shop):
    def make_upsert(sequence_number, time_str, product_id, price):
        return (
            sequence_number,
            at(time_str),
            "upsert",
            product_id,
            "Lamp",
            "Home",
            price,
        )

    shop.fix(
        raw_products=[
            (product_id, "Lamp", "Home", 1.0) for product_id in ("p1", "p2", None)
        ]
    )
    shop.run(
        "catalog",
        product_updates=[
            make_upsert(1, "12:00", "p1", 2.005),
            make_upsert(2, "12:00", "p2", 0.0),
        ],
    )
    shop.run(
        "catalog",
        product_updates=[
            make_upsert(3, "09:00", "p1", 3.0),
            make_upsert(4, "09:00", "p2", 3.0),
        ],
    )
    shop.repeat_last_batch("catalog")
    prices_df = (
        CatalogUpsert(spark, shop.home).dimension().select("product_id", "unit_price")
    )
    assert_rows_equal(prices_df, [("p1", Decimal("2.01")), (None, Decimal("1.00"))])


def test_fact_stream_joins_within_thirty_days_in_either_arrival_order(spark, shop):
    shop.run(
        "fact",
        raw_orders=[order("o1"), order(None)],
        raw_order_items=[line("early", "o2"), line("x", None)],
    )
    shop.run(
        "fact",
        raw_orders=[
            order("o2", delivered=32),
            order("o2", delivered=32),
            order("o2", delivered=33),
        ],
        raw_order_items=[line("in time", "o1", 32), line("too late", "o1", 33)],
    )
    shop.repeat_last_batch("fact")
    assert_rows_equal(
        FactStream(spark, shop.home).fact().select("order_item_id"),
        [("early",), ("early",), ("in time",)],
    )


def test_alerts_are_raised_once_when_due_and_never_retracted(spark, shop):
    job = MissingLineAlerts(spark, shop.home)
    orders = [
        order("in time"),
        order("late"),
        order("late"),
        order("cancelled", status="cancelled"),
        order(None),
    ]
    shop.run(
        "missing-lines", raw_orders=orders, raw_order_items=[line("a", "early", 2)]
    )
    assert rows_of(job.alerts()) == []

    lines = [line("b", "in time", 4), line("c", "late", 5)]
    shop.run(
        "missing-lines",
        raw_orders=[order("early", 4), order("waiting", 4)],
        raw_order_items=lines,
    )
    shop.repeat_last_batch("missing-lines")
    assert rows_of(job.alerts()) == [("late", day(2), day(4))]
    job.finish()
    assert_rows_equal(
        job.alerts(), [("late", day(2), day(4)), ("waiting", day(5), day(7))]
    )


def test_daily_revenue_counts_order_once_across_batches(spark, shop):
    shop.fix(raw_orders=[order("o1"), order("o2"), order("o3", None, 2)])
    assert rows_of(DailyRevenueStream(spark, shop.home).mart()) == []
    shop.run("daily-revenue", raw_order_items=[line("a", "o1", 90)])
    second_batch = [
        line("b", "o1", price=5.0),
        line("c", "o2", price=None),
        line("d", "o3"),
    ]
    shop.run("daily-revenue", raw_order_items=second_batch)
    shop.repeat_last_batch("daily-revenue")
    assert rows_of(DailyRevenueStream(spark, shop.home).mart()) == [
        (None, 1, 10.0, 10.0),
        (day(1), 2, 15.0, 7.5),
    ]


def test_leaderboard_reranks_products_after_refund(spark, shop):
    shop.fix(
        raw_orders=[order("o1", 5), order("o2", 12)],
        raw_products=[(key, "Lamp", None, 1.0) for key in "ab"],
    )
    first_batch = [
        line(None, "o1", product="a", quantity=3),
        line(None, "o1", product="b"),
        line(None, "o2", product="a"),
    ]
    shop.run("leaderboard", raw_order_items=first_batch)
    shop.run(
        "leaderboard",
        raw_order_items=[
            line(None, "o1", product="a", quantity=-3),
            line(None, "o1", product="?"),
        ],
    )
    shop.repeat_last_batch("leaderboard")
    expected = [
        (day(5), 1, "b", 1, 10.0),
        (day(5), 2, "a", 0, 0.0),
        (day(12), 1, "a", 1, 10.0),
    ]
    assert_rows_equal(WeeklyLeaderboard(spark, shop.home).leaderboard(), expected)


def test_windows_count_on_time_rows_and_quarantine_late_or_undated_rows(spark, shop):
    shop.run("order-rate", raw_orders=[order("o1"), order("undated", None, 2)])
    shop.run(
        "order-rate",
        raw_orders=[
            order(None),
            order("o2", 1, 4, status="cancelled"),
            order("late", 1, 5),
        ],
    )
    shop.repeat_last_batch("order-rate")
    job = OrderRateWindows(spark, shop.home)
    assert_rows_equal(
        job.windows(),
        [(at(time_str), 3, 2, 1) for time_str in ("09:15", "09:30", "09:45", "10:00")],
    )
    assert_rows_equal(
        job.set_aside().select("order_id", "reason"),
        [("undated", "undated"), ("late", "late")],
    )


def test_windows_count_out_of_order_batches(spark, shop):
    for extract_day in (10, 11, 3):
        shop.run("order-rate", raw_orders=[order("o1", extract_day - 1)])
    assert (
        sum(
            row_count
            for _, row_count, *_ in rows_of(
                OrderRateWindows(spark, shop.home).windows()
            )
        )
        == 3 * 4
    )


def test_batch_log_reads_only_batches_in_date_range(spark, tmp_path):
    log = DateIndexedBatchLog(spark, str(tmp_path), "extract_date date")
    for batch_id, extract_day in enumerate((1, 50, 60, 100)):
        log.write(
            create_dataframe(spark, "extract_date date", [(day(extract_day),)]),
            batch_id,
        )
    in_range_df = log.read_near(
        log.read_batch(2), days_before=30, days_after=30, without=2
    )
    assert rows_of(in_range_df) == [(day(50),)]
    assert all("batch_id=1" in path for path in in_range_df.inputFiles())


def test_late_order_merges_two_sessions(spark, shop):
    order_times = ["08:00:00", "10:00:00", "11:00:00", "11:30:01"]
    shop.run(
        "sessions",
        raw_orders=[order(time_str, at=time_str) for time_str in order_times]
        + [order("guest", customer=None)],
    )
    shop.run(
        "sessions",
        raw_orders=[order("bridge", delivered=99, at="10:30:00"), order("10:00:00")],
    )
    shop.repeat_last_batch("sessions")
    expected = [
        ("08:00", "08:00", 1),
        ("10:00", "11:00", 3),
        ("11:30:01", "11:30:01", 1),
    ]
    assert_rows_equal(
        OrderSessions(spark, shop.home).sessions(),
        [("c1", at(start), at(end), n) for start, end, n in expected],
    )


def test_late_order_extends_session_across_midnight_without_reading_later_partitions(
    spark, shop
):
    overnight_orders = [
        order("a", 1, at="23:50:00"),
        order("b", 2, at="00:15:00"),
        order("c", 2, at="00:40:00"),
    ]
    shop.run(
        "sessions",
        raw_orders=[order("morning", 1), *overnight_orders, order("later", 50)],
    )
    # Temporarily corrupt the later partition so the job fails if it reads it while processing the late order.
    partition_backup = {
        path: path.read_bytes()
        for path in Path(shop.home).glob(f"log/order_day={day(50)}/*.parquet")
    }
    assert partition_backup
    for path in partition_backup:
        path.write_bytes(b"unreadable")
    shop.run("sessions", raw_orders=[order("d", 2, delivered=99, at="01:00:00")])
    for path, content in partition_backup.items():
        path.write_bytes(content)
    sessions_df = (
        OrderSessions(spark, shop.home).sessions().select("session_start", "num_orders")
    )
    assert_rows_equal(
        sessions_df,
        [(at("10:00"), 1), (at("23:50"), 4), (datetime(2026, 2, 19, 10), 1)],
    )
