"""Test the physical plan properties that the jobs need in order to scale."""

from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ordermart import files
from ordermart.marts.products import estimate_category_elasticities, product_totals
from ordermart.marts.revenue import aggregate_day_sales
from ordermart.operators.cooccurrence import frequent_pairs, build_baskets
from ordermart.operators.joins import splittable_join
from ordermart.plans.facts import day_sales, order_fact, scaled_sales
from ordermart.registry import get_all_queries
from ordermart.scratch import materialize, scratch_scope, get_shared_root
from ordermart.session import run_concurrently
from tests.builders import day, settings
from tests.comparison import rows_of

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_daily_mart_pushes_down_status_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(get_all_queries()["daily_revenue_mart"](spark, small_dir))
    assert "EqualTo(order_status,completed)" in plan
    assert "ReadSchema: struct<order_id:string,quantity:int,unit_price:double>" in plan


def test_top_products_avoids_global_sort(spark, small_dir, plan_of):
    plan = plan_of(get_all_queries()["top_products_mart"](spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_duplicates_are_dropped_before_the_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        get_all_queries()["dim_customer"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name", ["fact_orders", "revenue_cube", "customer_value_mart", "orphan_key_report"]
)
def test_plan_avoids_forced_broadcasts_and_unscalable_operators(
    spark, small_dir, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(get_all_queries()[name](spark, small_dir))
    assert not [
        keyword
        for keyword in ("Broadcast", "Cartesian", "Python", "SinglePartition")
        if keyword in plan
    ]


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, plan_of):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined_df = splittable_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).selectExpr("max(text)", "max(count)")
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df, "simple")


@pytest.mark.parametrize("copied", ["orders", "lines"])
def test_fact_join_distributes_duplicate_rows_across_partitions(
    spark, tmp_path, copied
):
    def create_order_ids(table: str) -> DataFrame:
        order_id_expr = "IF(id % 3 = 0, 0, id)" if table == copied else "id"
        spark.range(90_000, numPartitions=1).selectExpr(
            f"{order_id_expr} AS order_id"
        ).write.parquet(f"{tmp_path}/{table}")
        return spark.read.parquet(f"{tmp_path}/{table}")

    orders = create_order_ids("orders").selectExpr(
        "*", "1 AS customer_id", "'2026' AS order_date", "'completed' AS order_status"
    )
    lines = create_order_ids("lines").selectExpr(
        "*",
        "1 AS order_item_id",
        "1 AS product_id",
        "1 AS quantity",
        "1D AS unit_price",
    )
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False},
    ):
        counts_df = (
            order_fact(orders, lines)
            .select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes = [row_count for _, row_count in rows_of(counts_df)]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 3 * median(partition_sizes)


def test_order_key_skewed_on_both_sides_avoids_join_explosion(spark):
    base_df = spark.range(1_000_000)
    orders = base_df.selectExpr(
        "'o1' AS order_id", "'2026-01-01' AS order_date", "'completed' AS order_status"
    )
    lines = base_df.selectExpr(
        "'o1' AS order_id", "'p1' AS product_id", "2 AS quantity", "0.25D AS unit_price"
    )
    assert rows_of(aggregate_day_sales(day_sales(orders, lines))) == [
        (day(1), 1, 5e11, 0.5)
    ]
    assert rows_of(product_totals(scaled_sales(orders, lines))) == [
        ("p1", 2 * 10**12, 5 * 10**11)
    ]
    catalog = spark.sql("SELECT 'p1' AS product_id, 'Home' AS category")
    assert rows_of(
        estimate_category_elasticities(scaled_sales(orders, lines), catalog, "copies")
    ) == [("Home", 10**12, 1, None)]


def test_frequent_pairs_does_not_enumerate_all_pairs_of_large_basket(spark):
    large_basket = spark.range(500_000).selectExpr("0L AS basket", "id AS item")
    small_baskets = spark.range(4).selectExpr(
        "1 + id DIV 2 AS basket", "7 + id % 2 AS item"
    )
    assert rows_of(
        frequent_pairs(build_baskets(large_basket.union(small_baskets)), 3)
    ) == [(7, 8, 3)]


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    unscoped_path = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        scoped_path = run_concurrently(
            spark, {"rows": lambda: materialize(spark.range(1))}
        )["rows"].inputFiles()[0]
    assert files.exists(spark, unscoped_path) and not files.exists(spark, scoped_path)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
