"""Test keyed tables, surrogate key maps, sampling, quarantine tables and SQL models."""

from datetime import datetime

import pytest

from ordermart.jobs.queries import customer_sample_extract
from ordermart.jobs.sampling import count_rows_per_customer, write_sample
from ordermart.jobs.surrogate_keys import SurrogateKeyMap
from ordermart.quality.deliveries import validate_and_write_records
from ordermart.quality.quarantine import audit_cleaning, validate_and_write_lines
from ordermart.sources.key_index import KeyIndex
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.tables import ShopTables
from tests.builders import day, create_dataframe
from tests.comparison import assert_rows_equal, rows_of

CHANGE_LOG_SCHEMA = (
    "change_id bigint, changed_at timestamp, change_type string, key string, value int"
)
EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)


def test_stale_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    initial_df = create_dataframe(
        spark, "key string, value int", [("a", 1), ("b", 2), (None, 3)]
    )
    KeyedTable(spark, f"{tmp_path}/table", "key").create(initial_df)
    newer_changes = [
        (1, LATE, "upsert", "a", 10),
        (2, LATE, "delete", "b", None),
        (3, LATE, "delete", None, None),
    ]
    older_changes = [
        (4, EARLY, "delete", "a", None),
        (5, EARLY, "upsert", "b", 20),
        (6, EARLY, "upsert", "c", None),
    ]
    table = KeyedTable(spark, f"{tmp_path}/table", "key")
    table.merge(create_dataframe(spark, CHANGE_LOG_SCHEMA, newer_changes))
    table.fold()
    for changes in (older_changes, older_changes, []):
        table.merge(create_dataframe(spark, CHANGE_LOG_SCHEMA, changes))
    assert_rows_equal(
        table.read(with_change_id=True), [("a", 10, 1), ("c", None, 6), (None, 3, None)]
    )


def test_merge_does_not_rewrite_files_until_compaction_threshold(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, f"{tmp_path}/table", "key")
    table.create(
        create_dataframe(
            spark, "key string, value int", [(f"k{n}", n) for n in range(100)]
        )
    )
    initial_files = set(table.read().inputFiles())
    table.merge(
        create_dataframe(spark, CHANGE_LOG_SCHEMA, [(1, LATE, "upsert", "k1", -1)])
    )
    assert initial_files < set(table.read().inputFiles())
    monkeypatch.setattr("ordermart.sources.keyed_table._MIN_FOLDED_BYTES", 0)
    table.merge(
        create_dataframe(
            spark,
            CHANGE_LOG_SCHEMA,
            [(n, LATE, "upsert", f"k{n}", -n) for n in range(2, 500)],
        )
    )
    assert not any(
        path in initial_files or "_recent" in path for path in table.read().inputFiles()
    )
    assert_rows_equal(table.read(), [(f"k{n}", -n) for n in range(500)])


def test_key_index_lookup_reads_only_matching_buckets(spark, tmp_path):
    KeyIndex(spark, str(tmp_path), "id bigint", "id", buckets=16).add(
        spark.range(1_000)
    )
    candidates_df = KeyIndex(
        spark, str(tmp_path), "id bigint", "id", buckets=3
    ).candidates_for(spark.range(7, 8))
    assert len(candidates_df.inputFiles()) == 1 and (7,) in rows_of(candidates_df)


def test_merge_raises_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), "key").merge(
            create_dataframe(spark, CHANGE_LOG_SCHEMA, [])
        )


def test_surrogate_keys_are_stable(spark, tmp_path):
    def create_ids_df(*values):
        return create_dataframe(spark, "id string", zip(values))

    key_map = SurrogateKeyMap(spark, f"{tmp_path}/keys", "id", "key")
    key_map.register(create_ids_df("m", "m", None), create_ids_df("z"))
    key_map.register(create_ids_df("a", "z"))
    key_map.register(create_ids_df("a"))
    assert_rows_equal(key_map.read(), [("m", 1), ("z", 2), ("a", 3)])
    assert_rows_equal(
        key_map.with_keys(create_ids_df("a", "a", None, "unregistered")),
        [(3,), (3,), (0,), (None,)],
    )


def test_sample_includes_all_related_rows_for_sampled_customers(
    spark, awkward_dir, tmp_path
):
    extract = ShopTables(spark, awkward_dir).extract
    sample = write_sample(extract, str(tmp_path), fraction=0.5, seed=3)
    customers, products, orders, lines = map(rows_of, extract)
    sampled_ids = {row[0] for row in rows_of(sample.customers)}
    expected_orders = [row for row in orders if row[1] in sampled_ids]
    expected_lines = [
        row for row in lines if row[1] in {row[0] for row in expected_orders} - {None}
    ]

    stored_tables = ShopTables(spark, str(tmp_path))
    assert_rows_equal(
        stored_tables.customers,
        [row for row in customers if row[0] in sampled_ids - {None}],
    )
    assert_rows_equal(stored_tables.orders, expected_orders)
    assert_rows_equal(stored_tables.order_items, expected_lines)
    assert_rows_equal(
        stored_tables.products,
        [
            row
            for row in products
            if row[0] in {row[2] for row in expected_lines} - {None}
        ],
    )

    order_ids = {
        customer: [row[0] for row in expected_orders if row[1] == customer]
        for customer in sampled_ids
    }
    expected_counts = [
        (customer, len(ids), sum(row[1] in ids for row in expected_lines))
        for customer, ids in order_ids.items()
    ]
    assert_rows_equal(count_rows_per_customer(sample), expected_counts)


def test_sample_matches_fraction_and_is_consistent_across_subsets(
    spark, medium_dir, tmp_path
):
    extract = ShopTables(spark, medium_dir).extract
    num_customers = extract.customers.select("customer_id").dropna().distinct().count()
    sampled_ids = {
        row[0] for row in rows_of(customer_sample_extract(spark, medium_dir))
    }
    assert abs(len(sampled_ids) - 0.1 * num_customers) <= 1.5 * num_customers**0.5

    subset_sample = write_sample(
        extract._replace(customers=extract.customers.filter("customer_id < '8'")),
        str(tmp_path),
    )
    assert {row[0] for row in rows_of(subset_sample.customers)} == {
        key for key in sampled_ids if key < "8"
    }


def test_accepted_and_quarantined_lines_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    tables = ShopTables(spark, awkward_dir)
    accepted_df, quarantined_df = validate_and_write_lines(
        tables.order_items, tables.orders, tables.products, f"{tmp_path}/lines"
    )
    assert_rows_equal(
        accepted_df.union(quarantined_df.drop("reason")), tables.order_items
    )


def test_cleaning_audit_writes_dropped_rows(spark, tmp_path):
    products = [
        ("p1", "A", None, 1.0),
        ("p1", "A", None, 1.0),
        ("p1", "B", None, 1.0),
        ("p1", "A", None, 0.0),
    ]
    audit_cleaning(
        create_dataframe(spark, "raw_customers", []),
        create_dataframe(spark, "raw_products", products),
        str(tmp_path),
    )
    outcomes = ["duplicate", "duplicate", "invalid_price"]
    expected = [(outcome, *row) for outcome, row in zip(outcomes, products[1:])]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/raw_products"), expected)


def test_malformed_records_are_quarantined_verbatim(spark, tmp_path):
    # Synthetic CSV content that is intentionally malformed.
    content = 'quantity,order_id\n2,o1\ntwo,"o,2"\n3\n'
    files_df = create_dataframe(
        spark, "drop_files", [("f", "order_items", day(1), content)]
    )
    report = validate_and_write_records(
        files_df, f"{tmp_path}/accepted", f"{tmp_path}/quarantine"
    )
    assert rows_of(report) == [("f", "order_items", 3, 1, 1, 1)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/accepted/order_items")) == [
        ("f", None, "o1", None, 2, None)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "content", "reason"
    )
    assert_rows_equal(
        quarantined_df, [('two,"o,2"', "bad_value"), ("3", "wrong_width")]
    )
