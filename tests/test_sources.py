"""Test CSV I/O, drop folder ingestion, lake and warehouse storage, and the synthetic extract."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, current_date, spark_partition_id

from ordermart.operators.joins import union_all
from ordermart.quality.keys import find_orphan_keys
from ordermart.quality.rules import check_rules, get_dataset_rules
from ordermart.schemas import DATASET_COLUMNS, Extract
from ordermart.sources import lake
from ordermart.sources.csv_files import read_csv, read_dataset, write_csv
from ordermart.sources.drops import (
    read_drop_folder,
    parse_text_records,
    deduplicate_files,
)
from ordermart.sources.synthetic import CATEGORIES, STATUS_SHARES, SyntheticShop
from tests.builders import create_dataframe, settings
from tests.comparison import assert_rows_equal, rows_of

# Synthetic strings chosen to exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    "a\r\nb",
    "\r",
    "\n",
    "  x ",
    "\t",
    "#x",
    '"',
    'a "b", c',
    "a\\",
    '\\"',
    "NULL",
    "😀 é",
    "x" * 5_000,
    None,
]


def test_csv_round_trips_and_is_readable_by_stdlib_reader(spark, tmp_path):
    rows = [(text, text, text, i / 7) for i, text in enumerate(EDGE_CASE_STRINGS)] + [
        (None, None, None, None)
    ]
    write_csv(create_dataframe(spark, "raw_products", rows), f"{tmp_path}/products.csv")
    assert_rows_equal(read_dataset(spark, str(tmp_path), "products"), rows)

    product_names = []
    for path in (tmp_path / "products.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            product_names += [record["product_name"] for record in csv.DictReader(file)]
    assert sorted(product_names) == sorted(row[1] or "" for row in rows)


def test_csv_columns_resolve_by_name_and_unparseable_values_become_null(
    spark, tmp_path
):
    (tmp_path / "order_items.csv").write_text(
        "gift.note,UNIT_PRICE,quantity,order_id\nhi,1.5,2,o1\n,5d,two,o2\n"
    )
    lines = read_dataset(spark, str(tmp_path), "order_items")
    assert lines.columns == ["order_id", "quantity", "unit_price", "gift.note"]
    assert_rows_equal(lines, [("o1", 2, 1.5, "hi"), ("o2", None, None, None)])


@pytest.mark.parametrize("value", ["1", '"two\nlines"'])
def test_read_csv_rejects_mismatched_headers(spark, tmp_path, value):
    (tmp_path / "first.csv").write_text(f"a,b\n{value},2\n")
    (tmp_path / "second.csv").write_text("b,a\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_read_csv_rejects_unterminated_quoted_field(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"never closed\n2,x\n')
    with pytest.raises(Exception, match="ends inside a quoted field"):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_type_inference_accepts_only_standard_literals(spark, tmp_path):
    expected_types = {
        ("12345678901234567890", "1"): "double",
        ("true", "false"): "string",
        ("1d", "2f"): "string",
        ("1e999", "1"): "string",
        ("2026-01-01 10:00:00", "10:15"): "string",
        ("2026-01-01 10:00:00", "2026-01-02"): "timestamp",
    }
    (tmp_path / "any.csv").write_text(
        "\n".join(",".join(record) for record in zip(*expected_types))
    )
    assert [
        data_type
        for _, data_type in read_csv(spark, str(tmp_path), header=False).dtypes
    ] == list(expected_types.values())


def test_csv_types_are_inferred_from_all_records(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        "1,1,1,2026-01-01,2026-01-01,\n" * 500
        + "2,3000000000,1.5,2026-01-02,unknown,\n"
    )
    df = read_csv(spark, f"{tmp_path}/any.csv", header=False)
    assert [data_type for _, data_type in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert df.count() == 501


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_parsed_in_parallel(spark, tmp_path, line_end):
    rng = random.Random(8)
    field_values = [*EDGE_CASE_STRINGS, 'a\n\n"b",c\nd', "tall\n" * 2_000]
    rows = [(str(n), *rng.choices(field_values, k=2)) for n in range(100)]
    with (tmp_path / "big.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "first.text", "second"), *rows, ()]
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 9_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_partition_conf):
        parsed_df = read_csv(spark, f"{tmp_path}/big.csv", infer_types=False)
        assert parsed_df.columns == ["id", "first.text", "second"]
        assert parsed_df.select(spark_partition_id()).distinct().count() > 1
        assert_rows_equal(parsed_df, rows)


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
@pytest.mark.parametrize(
    ("record", "fields"),
    [
        ("completed,,\r\n", ("completed", None, None)),
        ('"a\r\nb",,\r\n', ("a\r\nb", None, None)),
        ('5" nail,"say ""hi""",\n', ('5" nail', 'say "hi"', None)),
        ('5" nail,"x\ny",6" bolt\n\n', ('5" nail', "x\ny", '6" bolt')),
        ('"\n",a\rb,"\n"\n', ("\n", "a\rb", "\n")),
    ],
)
def test_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, record, fields, split_bytes
):
    (tmp_path / "any.csv").write_text(
        "id,a,b,c\n" + "".join(f"{n},{record}" for n in range(300)), newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_rows_equal(
            read_csv(spark, f"{tmp_path}/any.csv"), [(n, *fields) for n in range(300)]
        )


def test_parse_text_records_is_compatible_with_stdlib_csv(spark):
    rng = random.Random(7)
    files, expected = [], []
    for file_id in range(30):
        header = rng.sample(["a", "B", "extra"], 3)
        records = [
            dict(zip(header, rng.choices(EDGE_CASE_STRINGS, k=3)))
            for _ in range(rng.randrange(6))
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, header, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writeheader()
        writer.writerows(records)
        files.append((file_id, rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue()))
        expected += [(file_id, record["a"], record["B"], None) for record in records]
    parsed_df = parse_text_records(
        create_dataframe(spark, "file int, content string", files), ["a", "b", "absent"]
    )
    assert_rows_equal(
        parsed_df.filter("fits_header").select("file", "a", "b", "absent"), expected
    )


def test_drop_folder_paths_are_relative_and_resent_files_are_deduplicated(
    spark, tmp_path
):
    folder = tmp_path / "in box"
    for path, content in {
        "a+b %/orders.csv": "x",
        "z/orders-resent.csv": "x",
        "z/products.csv": "y",
    }.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
    files_df = read_drop_folder(spark, str(folder), "orders")
    assert files_df.count() == 2
    assert rows_of(deduplicate_files(files_df)) == [("a+b %/orders.csv", "orders", "x")]


def test_save_modes(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    assert lake.save(spark.range(1), path, "error")
    assert lake.save(spark.range(2), path, "append")
    assert not lake.save(spark.range(3), path, "ignore")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        lake.save(spark.range(4), path, "error")
    assert_rows_equal(spark.read.parquet(path), [(0,), (0,), (1,)])
    assert rows_of(lake.publish(spark.range(5, 6), path)) == [(5,)]


def test_synthetic_extract_passes_quality_checks_and_matches_spec(spark):
    extract = SyntheticShop(today=date(2026, 4, 1)).extract(spark)
    assert {name: df.columns for name, df in extract.items()} == {
        name: list(cols) for name, cols in DATASET_COLUMNS.items()
    }
    assert [df.count() for df in extract[:3]] == [500, 200, 5_000]
    reports = union_all(
        check_rules(df, get_dataset_rules(name, df)) for name, df in extract.items()
    )
    assert rows_of(reports.filter("NOT passed")) == []
    assert (
        rows_of(
            find_orphan_keys(
                Extract(
                    *(df.withColumn("extract_date", current_date()) for df in extract)
                )
            )
        )
        == []
    )

    status_shares = dict(
        rows_of(extract.orders.groupBy("order_status").agg(count("*") / 50))
    )
    assert status_shares == pytest.approx(STATUS_SHARES, abs=2)
    assert_rows_equal(extract.products.select("category").distinct(), zip(CATEGORIES))
    date_range = extract.orders.selectExpr(
        "min(left(order_date, 10))", "max(left(order_date, 10))"
    )
    assert rows_of(date_range) == [("2026-01-01", "2026-04-01")]
    assert_rows_equal(
        extract.order_items.groupBy("order_id").count().select("count").distinct(),
        zip(range(1, 6)),
    )
    assert extract.order_items.join(
        extract.products, ["product_id", "unit_price"], "left_anti"
    ).isEmpty()


def test_synthetic_data_depends_on_seed_but_not_on_partitioning(spark):
    lines = rows_of(SyntheticShop(num_orders=50).order_items(spark))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert_rows_equal(SyntheticShop(num_orders=50).order_items(spark), lines)
    assert not set(
        rows_of(SyntheticShop(num_orders=50, seed=1).order_items(spark))
    ) & set(lines)
