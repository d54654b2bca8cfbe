"""Tests for model quality on holdout data, data leakage and handling of empty training data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from ordermart.models import queries, recommendations
from ordermart.models.categories import predict_categories
from ordermart.models.demand import forecast_demand
from ordermart.models.recommendations import recommend_products
from ordermart.models.repeat_purchases import predict_repeat_purchases
from ordermart.models.returns import predict_returns
from ordermart.models.segments import segment_customers
from ordermart.plans.facts import order_day
from ordermart.plans.star import StarSchema
from tests.builders import day, create_dataframe, line, order
from tests.comparison import run_duckdb_query, assert_rows_equal, rows_of

SALES_SCHEMA = "customer_id string, order_id string, product_id string, order_day date, quantity int, amount int"
PRODUCTS_SCHEMA = (
    "product_id string, product_name string, category string, unit_price double"
)


def compute_roc_auc(labels_and_scores) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    labels, scores = map(np.array, zip(*labels_and_scores))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, medium_dir
):
    purchases = run_duckdb_query(
        medium_dir, "SELECT customer_id, product_id, order_day FROM sales_lines"
    )
    purchases = [row for row in purchases if None not in row]
    cutoff_date = max(order_date for *_, order_date in purchases) - timedelta(21)
    train_pairs = {
        (customer, product)
        for customer, product, order_date in purchases
        if order_date <= cutoff_date
    }
    holdout_pairs = {
        (customer, product)
        for customer, product, order_date in purchases
        if order_date > cutoff_date
    }

    result = recommend_products(StarSchema(spark, medium_dir).line_sales)
    recs_by_customer = defaultdict(list)
    for customer, rank, product, score in sorted(rows_of(result.predictions)):
        recs_by_customer[customer].append((rank, product, score))
    recommended_pairs = {
        (customer, product)
        for customer, recs in recs_by_customer.items()
        for _, product, _ in recs
    }

    assert set(recs_by_customer) == {customer for customer, _ in train_pairs}
    assert (
        len(recommended_pairs) == 10 * len(recs_by_customer)
        and not recommended_pairs & train_pairs
    )
    for ranks, _, scores in (zip(*recs) for recs in recs_by_customer.values()):
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)
    assert (
        result.metrics["hits"]
        == len(recommended_pairs & holdout_pairs)
        > result.metrics["popularity_hits"]
    )


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    purchases = [
        ("all", "a"),
        ("all", "b"),
        ("all", "c"),
        ("one", "a"),
        ("two", "a"),
        ("two", "b"),
        (None, "d"),
    ]
    rows = [
        (customer, f"order of {customer}", product, day(1), 1, 1)
        for customer, product in purchases
    ]
    result = recommend_products(
        create_dataframe(
            spark, SALES_SCHEMA, [*rows, ("late", "o", "held out", day(30), 1, 1)]
        )
    )
    assert_rows_equal(
        result.predictions.drop("score"),
        [("one", 1, "b"), ("one", 2, "c"), ("two", 1, "c")],
    )


def test_recommendation_scores_include_all_pairs_in_large_baskets(spark):
    rng = random.Random(5)
    baskets = [
        range(80),
        range(10, 100),
        range(30, 110),
        *(rng.sample(range(110), size) for size in [3, 15] * 15),
    ]
    baskets = [{f"p{i:03}" for i in basket} for basket in baskets]
    rows = [
        (f"c{n}", f"o{n}", product, day(1), 1, 1)
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    result = recommend_products(
        create_dataframe(
            spark, SALES_SCHEMA, [*rows, ("late", "o", "held out", day(30), 1, 1)]
        )
    )

    product_counts = Counter(product for basket in baskets for product in basket)
    cooccurrence_counts = Counter(
        (a, b) for basket in baskets for a in basket for b in basket
    )
    expected = []
    for n, purchased in enumerate(baskets):
        popular_products = sorted(
            set(product_counts) - purchased,
            key=lambda product: (-product_counts[product], product),
        )[:10]
        scores = Counter(
            {
                product: 4 * product_counts[product] / product_counts.total()
                for product in popular_products
            }
        )
        for (a, b), support in cooccurrence_counts.items():
            if a in purchased and b not in purchased and support >= 2:
                scores[b] += support / (product_counts[a] + 10)
        top_candidates = sorted(
            (-np.float32(score), -product_counts[product], product)
            for product, score in scores.items()
        )[:10]
        expected += [
            (f"c{n}", rank, product, -float(score))
            for rank, (score, _, product) in enumerate(top_candidates, 1)
        ]
    assert_rows_equal(result.predictions, expected)


def test_recommendations_handle_large_baskets_without_materializing_pairs(spark):
    column_exprs = (
        "'wholesaler'",
        "string(id % 2)",
        "string(id DIV 2)",
        "DATE '2026-01-01'",
        "1",
        "1",
    )
    retail_sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [("c1", "o1", "7", day(1), 1, 1), ("c1", "o2", "8", day(30), 1, 1)],
    )
    recommendations_df = recommend_products(
        retail_sales_df.union(spark.range(200_000).selectExpr(*column_exprs))
    ).predictions
    assert rows_of(recommendations_df.groupBy("customer_id").count()) == [("c1", 10)]


def test_recommendation_scoring_splits_skewed_customer_across_tasks(spark, monkeypatch):
    partition_sizes = []
    original_top_per_group = recommendations.top_per_group

    def record_partition_sizes(scores_df, *args):
        partition_sizes.extend(
            row["count"]
            for row in scores_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_top_per_group(scores_df, *args)

    monkeypatch.setattr(recommendations, "top_per_group", record_partition_sizes)
    monkeypatch.setattr(recommendations, "_VOTES_PER_TASK", 200, raising=False)
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_PIECE", 100)
    paired_purchases = [
        (f"c{n}", f"o{n}", f"{prefix}{n // 2}") for n in range(600) for prefix in "ab"
    ]
    purchases = [
        *paired_purchases,
        *(("wholesaler", f"w{n}", f"a{n}") for n in range(300)),
    ]
    rows = [
        *((*purchase, day(1), 1, 1) for purchase in purchases),
        ("late", "o", "held out", day(30), 1, 1),
    ]
    recommendations_df = recommend_products(
        create_dataframe(spark, SALES_SCHEMA, rows)
    ).predictions.filter("customer_id = 'wholesaler'")
    assert [row.product_id[0] for row in recommendations_df.collect()] == ["b"] * 10
    assert max(partition_sizes) < 300


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, medium_dir):
    customers = np.array(
        [row[1:] for row in rows_of(queries.customer_segments(spark, medium_dir))]
    )
    features, segments = np.log1p(customers[:, :3]), customers[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_share_a_segment(spark):
    sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [(customer, customer, "p1", day(1), 1, -5) for customer in "ab"],
    )
    assert_rows_equal(
        segment_customers(sales_df).predictions,
        [("a", 0, 1, 0.0, 0), ("b", 0, 1, 0.0, 0)],
    )


def test_return_risk_ranks_holdout_orders_without_label_leakage(spark, medium_dir):
    star_schema = StarSchema(spark, medium_dir)
    result = predict_returns(
        star_schema.orders, star_schema.order_items, star_schema.dim_product
    )
    rows = rows_of(result.predictions)
    assert result.metrics["area_under_roc"] == pytest.approx(
        compute_roc_auc(row[2:] for row in rows)
    )
    assert result.metrics["area_under_roc"] >= 0.6

    is_completed_holdout = col("order_id").isin([row[0] for row in rows]) & (
        col("order_status") == "completed"
    )
    relabeled_orders_df = star_schema.orders.withColumn(
        "order_status",
        when(is_completed_holdout, "returned").otherwise(col("order_status")),
    )
    relabeled_result = predict_returns(
        relabeled_orders_df, star_schema.order_items, star_schema.dim_product
    )
    risks = dict(rows_of(relabeled_result.predictions.select("order_id", "risk")))
    assert risks == pytest.approx({order_id: risk for order_id, *_, risk in rows})
    assert relabeled_result.metrics["area_under_roc"] is None


def test_return_risk_covers_all_holdout_orders_and_reflects_category(spark):
    train_orders = [
        order(
            f"o{n}", customer=f"c{n}", status="returned" if n % 4 == 0 else "completed"
        )
        for n in range(80)
    ]
    recent_orders = [
        order("shoes", 40),
        order("book", 40),
        order("book", 41, status="returned"),
        order(None, 40),
    ]
    recent_orders += [
        order("bare", 40, customer=None),
        order("undated", None, 41),
        order("unsent", 40, status="cancelled"),
    ]
    lines = [
        line(None, f"o{n}", product="book" if n % 2 else "shoes") for n in range(80)
    ]
    lines += [
        line(None, "shoes", product="shoes"),
        line(None, "book", product="book"),
        line(None, None, product=None),
    ]
    catalog_df = create_dataframe(
        spark,
        PRODUCTS_SCHEMA,
        [("shoes", None, "Apparel", 1.0), ("book", None, "Books", 1.0)],
    )

    result = predict_returns(
        create_dataframe(spark, "raw_orders", train_orders + recent_orders),
        create_dataframe(spark, "raw_order_items", lines),
        catalog_df,
    )
    expected = [
        ("shoes", day(40), False),
        ("book", day(40), True),
        ("bare", day(40), False),
    ]
    assert_rows_equal(result.predictions.drop("risk"), expected)
    risks = dict(rows_of(result.predictions.select("order_id", "risk")))
    assert 0 < risks["book"] < risks["bare"] < risks["shoes"] < 1


def test_repeat_purchase_probability_defaults_to_half_with_insufficient_history(spark):
    orders = [
        order("o1"),
        order("o1"),
        order("o2", 2),
        order("o3", 30),
        order("o4", 9, customer="c2"),
    ]
    orders += [
        order(None, 30, customer="c2"),
        order("o5", customer=None),
        order("o6", 10, customer="newcomer"),
    ]
    predictions_df = predict_repeat_purchases(
        create_dataframe(spark, "raw_orders", orders)
    ).predictions
    assert_rows_equal(predictions_df, [("c1", 2, True, 0.5), ("c2", 1, False, 0.5)])


def test_repeat_purchase_model_ranks_customers_without_holdout_leakage(
    spark, medium_dir
):
    orders_df = StarSchema(spark, medium_dir).orders
    result = predict_repeat_purchases(orders_df)
    rows = rows_of(result.predictions)
    assert result.metrics["area_under_roc"] == pytest.approx(
        compute_roc_auc(row[2:] for row in rows)
    )
    assert result.metrics["area_under_roc"] >= 0.7

    ((latest_date,),) = run_duckdb_query(
        medium_dir,
        "SELECT max(order_day) FROM dated_orders WHERE order_status = 'completed'",
    )
    masked_customer_id = when(
        order_day(orders_df) > latest_date - timedelta(21), "stranger"
    ).otherwise(col("customer_id"))
    masked_predictions_df = predict_repeat_purchases(
        orders_df.withColumn("customer_id", masked_customer_id)
    ).predictions
    probabilities = dict(
        rows_of(masked_predictions_df.select("customer_id", "probability"))
    )
    assert probabilities == pytest.approx(
        {customer: probability for customer, *_, probability in rows}
    )


def test_forecast_beats_flat_baseline(spark, large_dir):
    star_schema = StarSchema(spark, large_dir)
    result = forecast_demand(star_schema.line_sales, star_schema.dim_product)
    absolute_error = sum(
        abs(actual - forecast) for *_, actual, forecast in rows_of(result.predictions)
    )
    assert result.metrics["absolute_error"] == pytest.approx(absolute_error)
    assert absolute_error < result.metrics["baseline_absolute_error"]


def test_forecast_uses_full_training_history(spark):
    units_by_day = {n: 10 if n <= 7 * 21 else 50 for n in range(1, 7 * 30 + 1)}
    sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [
            ("c1", "o1", "p1", day(n), quantity, 1)
            for n, quantity in units_by_day.items()
        ],
    )
    forecast_df = forecast_demand(
        sales_df,
        create_dataframe(spark, PRODUCTS_SCHEMA, [("p1", "Lamp", "Home", 1.0)]),
    ).predictions
    assert rows_of(forecast_df.select("forecast_units").distinct()) == [(10.0,)]


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_holdout(spark):
    units_by_day = (
        {n: 1 + n % 7 for n in range(1, 57)}
        | {20: 500}
        | dict.fromkeys(range(58, 71), 99)
    )
    sales_df = create_dataframe(
        spark,
        SALES_SCHEMA,
        [
            ("c1", "o1", "p1", day(n), quantity, 1)
            for n, quantity in units_by_day.items()
        ],
    )
    forecast_df = forecast_demand(
        sales_df,
        create_dataframe(spark, PRODUCTS_SCHEMA, [("p1", "Lamp", "Home", 1.0)]),
    ).predictions
    assert_rows_equal(
        forecast_df,
        [("Home", day(n), units_by_day.get(n, 0), 1.0 + n % 7) for n in range(57, 71)],
    )


def test_categories_are_predicted_from_product_names(spark, large_dir):
    result = predict_categories(StarSchema(spark, large_dir).dim_product)
    is_correct = [
        actual == predicted
        for _, split, actual, predicted in rows_of(result.predictions)
        if split == "test"
    ]
    assert result.metrics["test_accuracy"] == pytest.approx(np.mean(is_correct))
    assert np.mean(is_correct) >= 0.75


def test_only_training_categories_are_predicted(spark):
    products = [
        ("p7", "Red Lamp", "Home", 9.0),
        ("p8", "Big Lamp", "Home", 9.0),
        ("p9", "Red Kite", "Toys", 70.0),
        ("p0", "Blue Kite", "Secret", 70.0),
        ("p1", None, None, 5000.0),
        (None, "Lamp", "Secret", 9.0),
    ]
    predictions_df = predict_categories(
        create_dataframe(spark, PRODUCTS_SCHEMA, products), smoothing=1
    ).predictions
    expected = [("p0", "test", "Secret", "Toys"), ("p1", "unlabelled", None, "Home")]
    assert_rows_equal(predictions_df.filter("role != 'train'"), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.product_recommendations,
        queries.customer_segments,
        queries.return_risk_model,
        queries.repeat_purchase_model,
        queries.category_demand_forecast,
        queries.product_category_model,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
