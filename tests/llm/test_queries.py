"""Tests for the query CLI, and DuckDB cross-checks for queries that have a SQL equivalent."""

import duckdb
import pytest

from ordermart.crosscheck import read_sql
from ordermart.llm import queries
from ordermart.llm.__main__ import main
from tests.comparison import assert_rows_equal
from tests.llm.test_simhash import compute_reference_simhash


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.nearest_vectors, queries.warc_round_trip],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings", "pages"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(read_sql("ordermart.llm", query.__name__))
    result = query(spark, medium_dir)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_cli_writes_fingerprints_as_hex(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("ordermart.llm.__main__.build_session", lambda _: spark)
    main(["simhash_components", small_dir, f"{tmp_path}/out"])
    docs = queries.read_table(spark, small_dir, "documents").collect()
    expected = [
        (row.doc_id, f"{compute_reference_simhash(row.text) % 2**64:016x}")
        for row in docs
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "fingerprint"), expected
    )
