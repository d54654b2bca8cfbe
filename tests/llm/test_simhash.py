"""Tests comparing SimHash fingerprints with a bit-by-bit reference, and the pivot search with an all-pairs search."""

import random

import pytest
from xxhash import xxh64_intdigest

from ordermart.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    cluster_fingerprints,
)
from ordermart.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    collect_texts_by_id,
)


def signed(value):
    return value - (value >> 63 << 64)


def compute_reference_simhash(text):
    words = text.encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, 1))
        if words
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_fingerprints_match_reference(spark):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(["A", "a", "É", "b\n"], k=i))) for i in range(40)]
    rows += [(100, " ".join(generate_random_words(rng, 70_000))), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, compute_reference_simhash(text))
        for doc_id, text in collect_texts_by_id(rows).items()
    ]
    assert (
        sorted(map(tuple, compute_fingerprints(documents(spark, rows)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, tile_rows, cell_size", [(3, 2048, 16), (3, 7, 16), (2, 50, 0)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, max_distance, tile_rows, cell_size
):
    monkeypatch.setattr("ordermart.llm.simhash._CELL_SIZE", cell_size)
    rng = random.Random(max_distance)
    fingerprints = [0, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < 700:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    rng.shuffle(fingerprints)
    expected = {}
    for component_id in range(len(fingerprints)):
        stack = [component_id]
        while stack:
            if (node := stack.pop()) not in expected:
                expected[node] = component_id
                stack += [
                    i
                    for i, fingerprint in enumerate(fingerprints)
                    if (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
                ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    ):
        components_df = cluster_fingerprints(fingerprints_df, max_distance, tile_rows)
    assert sorted(
        map(tuple, components_df.select("doc_id", "component_id").collect())
    ) == sorted(expected.items())


def test_keeps_first_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_random_words(random.Random(1), 2000))
    rows = [(i, text + " more" * (i % 2)) for i in range(5, 300)] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        5,
        9001,
        9004,
        9005,
        9006,
        9007,
        2**63 - 1,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
