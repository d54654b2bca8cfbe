"""Test the generic operators against plain Python or Spark, with thresholds low enough to exercise skew handling."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from ordermart.operators.as_of import as_of_join
from ordermart.operators.bloom import build_bloom_filter
from ordermart.operators.calendar import fill_missing_days
from ordermart.operators.changes import apply_changes, build_scd2_history
from ordermart.operators.joins import splittable_join, tiled_join
from ordermart.operators.salting import SkewedKeys, salted_join
from ordermart.operators.scans import max_before, min_after, sum_before, with_scans
from ordermart.operators.sessions import sessionize
from tests.builders import day, create_dataframe, settings
from tests.comparison import assert_rows_equal, rows_of

CHANGE_LOG_SCHEMA = (
    "change_id bigint, changed_at timestamp, change_type string, key string, value int"
)


def timestamp_at_minute(minute: int | None) -> datetime | None:
    return None if minute is None else datetime(2026, 1, 1) + timedelta(minutes=minute)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_splittable_join_matches_plain_join(spark, how):
    left = create_dataframe(
        spark, "key string, a int", [("x", 1), ("x", 1), ("y", 2), (None, 3), ("z", 4)]
    )
    right = create_dataframe(
        spark, "key string, b int", [("x", 5), ("x", 6), (None, 7), ("y", None)]
    )
    assert_rows_equal(
        splittable_join(left, right, "key", how), left.join(right, "key", how)
    )


@pytest.mark.parametrize(
    ("how", "heavy_right"),
    [("inner", "xy"), ("left", ""), ("left_semi", ""), ("left_anti", "")],
)
def test_salted_join_matches_plain_join(spark, how, heavy_right):
    left = create_dataframe(
        spark,
        "key string, a int",
        [("x", 1), ("y", 2), (None, 3), ("z", 4), ("light", 5)] * 4,
    ).repartition(3)
    right = create_dataframe(
        spark,
        "key string, b int",
        [("x", 5), ("x", 6), (None, 7), ("y", None), ("light", 8)] * 2,
    )
    skewed_keys = SkewedKeys(frozenset("xz"), frozenset(heavy_right))
    assert_rows_equal(
        salted_join(left, right.repartition(3), "key", skewed_keys, how),
        left.join(right, "key", how),
    )


def test_salted_join_rejects_replicating_preserved_side_of_outer_join(spark):
    with pytest.raises(ValueError, match="more than once"):
        salted_join(
            spark.range(1),
            spark.range(1),
            "id",
            SkewedKeys(right=frozenset([0])),
            "left",
        )


def test_tiled_join_matches_plain_join(spark):
    left = create_dataframe(
        spark,
        "key string, a int",
        [("hot", n % 9) for n in range(20)] + [("cold", 0), (None, 0)],
    )
    right = left.withColumnRenamed("a", "b")
    assert_rows_equal(
        tiled_join(left, right, "key", tile_rows=3), left.join(right, "key")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    history = spark.range(30_000).selectExpr(
        "CAST(id AS string) AS key", "id % 10 = 0 AS in_batch"
    )
    filtered_df = history.transform(
        build_bloom_filter(history.filter("in_batch"), "key", min_keys=0)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(in_batch)", "count_if(NOT in_batch)"
    ).first()
    assert filtered_df.columns == history.columns
    assert true_positives == 3_000
    assert false_positives < 0.03 * 27_000


def test_bloom_filter_is_skipped_when_batch_exceeds_size_limit(spark):
    history = spark.range(100)
    assert (
        build_bloom_filter(history, "id", min_keys=0, max_words=1)(history) is history
    )


def test_scans_accumulate_across_partitions(spark, many_slices):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), n, rng.choice([None, -2, 3, n]))
        for n in range(300)
    ]
    scans = {
        "total": sum_before("value"),
        "peak": max_before("value"),
        "low": min_after("value"),
    }

    def build_expected_row(key, position, value):
        group_rows = [
            (pos, v) for group, pos, v in rows if group == key and v is not None
        ]
        before = [v for pos, v in group_rows if pos < position]
        after = [v for pos, v in group_rows if pos > position]
        return (
            key,
            position,
            value,
            sum(before),
            max(before, default=None),
            min(after, default=None),
        )

    result_df = with_scans(
        create_dataframe(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        **scans,
    )
    assert_rows_equal(result_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("short_history", [1_000, 5])
def test_as_of_join_returns_latest_change_at_event_time(
    spark, many_slices, short_history
):
    rng = random.Random(2)
    minutes = [None, *range(20)]
    changes = [
        (n, timestamp_at_minute(rng.choice(minutes)), key, n)
        for n, key in enumerate(["hot"] * 40 + ["a", "a", None])
    ]
    events = [
        (
            rng.choice(["hot", "a", "unknown", None]),
            timestamp_at_minute(rng.choice(minutes)),
        )
        for _ in range(150)
    ]

    def get_value_as_of(key, event_time):
        if key is None or event_time is None:
            return None
        prior_changes = [
            (ts or datetime.min, n)
            for n, ts, change_key, _ in changes
            if change_key == key and (ts or event_time) <= event_time
        ]
        return max(prior_changes)[1] if prior_changes else None

    change_log = create_dataframe(
        spark,
        "change_id bigint, changed_at timestamp, key string, value int",
        changes + changes[:3],
    )
    joined_df = as_of_join(
        create_dataframe(spark, "key string, time timestamp", events),
        change_log,
        "key",
        "time",
        "found",
        short_history,
    )
    assert_rows_equal(
        joined_df.select("key", "time", "found.value"),
        [(*event, get_value_as_of(*event)) for event in events],
    )


def test_apply_changes_uses_latest_upsert_or_delete_per_key(spark):
    snapshot = create_dataframe(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)],
    )
    changes = [
        (1, timestamp_at_minute(9), "upsert", "a", None),
        (2, timestamp_at_minute(1), "delete", "a", None),
        (3, timestamp_at_minute(1), "upsert", "b", 6),
        (4, timestamp_at_minute(1), "delete", "b", None),
        (5, timestamp_at_minute(1), "upsert", "d", 7),
        (6, timestamp_at_minute(1), "delete", None, None),
    ]
    assert_rows_equal(
        apply_changes(
            snapshot, create_dataframe(spark, CHANGE_LOG_SCHEMA, changes), "key"
        ),
        [("a", None), ("c", 4), ("d", 7), (None, 5)],
    )


@pytest.mark.parametrize("changes_per_task", [1_000, 3])
def test_scd2_history_collapses_consecutive_identical_versions(
    spark, many_slices, changes_per_task
):
    changes = [
        (1, timestamp_at_minute(1), "upsert", "a", 1),
        (2, timestamp_at_minute(2), "upsert", "a", 9),
        (3, timestamp_at_minute(2), "upsert", "a", None),
        (4, timestamp_at_minute(3), "upsert", "a", None),
        (6, timestamp_at_minute(4), "delete", "a", None),
        (5, timestamp_at_minute(5), "upsert", "a", None),
        (7, timestamp_at_minute(1), "delete", "b", None),
        (8, timestamp_at_minute(2), "upsert", "b", 2),
    ]
    snapshot = create_dataframe(spark, "key string, value int", [("a", 1)])
    change_log = create_dataframe(spark, CHANGE_LOG_SCHEMA, changes + changes[:2])
    assert_rows_equal(
        build_scd2_history(snapshot, change_log, "key", ["value"], changes_per_task),
        [
            ("a", 1, 1, None, timestamp_at_minute(2), False),
            ("a", 2, None, timestamp_at_minute(2), timestamp_at_minute(4), False),
            ("a", 3, None, timestamp_at_minute(5), None, True),
            ("b", 1, 2, timestamp_at_minute(2), None, True),
        ],
    )


def test_sessionize_splits_only_when_inactivity_exceeds_gap(spark):
    rng = random.Random(3)
    events = sorted(
        (rng.choice("aab"), rng.randrange(-40, 200) * 10, f"o{rng.randrange(60)}")
        for _ in range(200)
    )
    expected = []
    for customer, customer_events in groupby(events, key=lambda event: event[0]):
        sessions = []
        for _, minute, order_id in customer_events:
            if not sessions or minute - sessions[-1][-1][0] > 30:
                sessions.append([])
            sessions[-1].append((minute, order_id))
        expected += [
            (
                customer,
                timestamp_at_minute(session[0][0]),
                timestamp_at_minute(session[-1][0]),
                len({o for _, o in session}),
            )
            for session in sessions
        ]

    schema = "customer_id string, order_date timestamp, order_id string"
    events_df = create_dataframe(
        spark,
        schema,
        [
            (customer, timestamp_at_minute(minute), order_id)
            for customer, minute, order_id in events
        ],
    )
    assert_rows_equal(sessionize(events_df, timedelta(minutes=30)), expected)


def test_missing_days_are_filled_with_zeros(spark):
    series = fill_missing_days(
        create_dataframe(
            spark,
            "order_day date, units int",
            [(day(4), 7), (day(1), 5), (day(2), None)],
        ),
        ["units"],
    )
    assert rows_of(series.orderBy(col("order_day"))) == [
        (day(1), 5),
        (day(2), 0),
        (day(3), 0),
        (day(4), 7),
    ]
