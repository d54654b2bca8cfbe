"""End-to-end CLI tests, from extract generation to published tables."""

import shlex
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ordermart.cli import main
from tests.builders import create_arrow_table, day, line, order
from tests.comparison import rows_of


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(shlex.split(command)) == status
        return capsys.readouterr().out

    return run_command


def test_builds_and_publishes_model_from_generated_extract(run, tmp_path):
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    run(f"generate --raw-dir {tmp_path}/raw --num-customers 20 --num-orders 100")
    run(
        f"daily-run --raw-dir {tmp_path}/raw --lake-dir {tmp_path}/lake {warehouse_arg} --top-n 3 --retries 0"
    )
    run(f"check {warehouse_arg}")
    assert "|20 " in run(
        f"sql 'SELECT count(*) AS customers FROM {{dim_customer}}' {warehouse_arg}"
    )

    (tmp_path / "leaders.sql").write_text(
        "SELECT count(*) AS leaders FROM {top_products_mart}"
    )
    run(f"build-model leaders --models-dir {tmp_path} {warehouse_arg}")
    assert "|3 " in run(f"preview --table leaders {warehouse_arg}")


def test_validates_lands_and_queries_extract(spark, run, tmp_path):
    raw_dir_arg = f"--raw-dir {tmp_path}/raw"
    run(f"generate {raw_dir_arg} --num-products 50 --num-orders 100")
    (tmp_path / "raw/products.csv/free.csv").write_text(
        "product_id,product_name,category,unit_price\np,Air,Toys,0\n"
    )
    run(f"validate {raw_dir_arg}")
    run(f"validate {raw_dir_arg} --tolerance 0.01", status=1)

    for day_number in (1, 2, 2):
        run(f"land {day(day_number)} {raw_dir_arg} --data-dir {tmp_path}/tables")
    run(
        f"query extract_lateness --data-dir {tmp_path}/tables --out {tmp_path}/lateness"
    )
    extract_counts_df = spark.read.parquet(f"{tmp_path}/lateness").select(
        "extract_date", "row_count"
    )
    assert sorted(rows_of(extract_counts_df)) == [(day(1), 100), (day(2), 100)]


def test_fact_table_load_and_maintenance_commands(spark, run, tmp_path):
    tables = {
        "raw_orders": [order("o1")],
        "raw_order_items": [line("a", "o1", 2), line("b", "o1", 3)],
        "order_updates": [],
        "customer_updates": [],
    }
    for table, rows in tables.items():
        pq.write_table(create_arrow_table(table, rows), tmp_path / f"{table}.parquet")
    dir_args = f"--data-dir {tmp_path} --fact-dir {tmp_path}/fact"
    for day_number in (2, 3):
        run(f"load-delivery {day(day_number)} {dir_args} --mart-dir {tmp_path}/mart")
    run(f"compact --fact-dir {tmp_path}/fact")
    assert len(list(tmp_path.glob("fact/order_day=*/*.parquet"))) == 1
    run(f"backfill {day(1)} {day(2)} {dir_args}")
    run(f"forget-customers {dir_args}")
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 2
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/mart").select("num_orders", "total_revenue")
    ) == [(1, 20.0)]


def test_applies_changes_and_exports_orders_with_empty_source_tables(
    run, empty_dir, tmp_path
):
    customer_upsert = (
        1,
        datetime(2026, 1, 1),
        "upsert",
        "c1",
        "Ada",
        "Berg",
        " ADA@example.com",
        "Norway",
        "2026-01-01",
    )
    pq.write_table(
        create_arrow_table("customer_updates", [customer_upsert]),
        tmp_path / "customer_updates.parquet",
    )
    pq.write_table(
        create_arrow_table("order_updates", []), tmp_path / "order_updates.parquet"
    )
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    run(
        f"apply-changes {tmp_path} --data-dir {empty_dir} --lake-dir {tmp_path}/lake {warehouse_arg}"
    )
    assert "|ada@example.com" in run(f"preview --table dim_customer {warehouse_arg}")
    run(f"export-orders --data-dir {empty_dir} --export-dir {tmp_path}/orders")
    assert (tmp_path / "orders" / "_SUCCESS").exists()


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    (tmp_path / "raw_order_items").mkdir()
    pq.write_table(
        create_arrow_table("raw_order_items", [line("a", "o1")] * 2),
        tmp_path / "raw_order_items" / "1.parquet",
    )
    run(f"stream line-dedupe --landing-dir {tmp_path} --streams-dir {tmp_path}/streams")
    assert spark.read.parquet(f"{tmp_path}/streams/line-dedupe/lines").count() == 1


def test_lists_queries_and_writes_query_results(spark, run, small_dir, tmp_path):
    assert "top_products_mart" in run("list")
    run(f"query top_products_mart --data-dir {small_dir} --out {tmp_path}/best")
    assert spark.read.parquet(f"{tmp_path}/best").count() == 10
