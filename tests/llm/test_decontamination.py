"""Tests for benchmark decontamination, comparing the prefix-filtered join with a brute-force sliding window."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from ordermart.llm.decontamination import detect_contamination, drop_contaminated
from ordermart.llm.queries import benchmark_contamination
from ordermart.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    collect_texts_by_id,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_brute_force(text, items, window_words, shingle_words, share):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if item_id is not None
    ):
        window_size = min(window_words, len(item_words))
        shingle_size = min(shingle_words, window_size)
        shingles = [
            slice(i, i + shingle_size) for i in range(window_size - shingle_size + 1)
        ]
        for item_window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                doc_window = words[start : start + window_size]
                if sum(
                    doc_window[shingle] == item_window[shingle] for shingle in shingles
                ) >= share * len(shingles):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids),
    )


@pytest.mark.parametrize("share, broadcast_rows", [("1", 500_000), ("0.6", 0)])
def test_prefix_filtered_join_matches_brute_force(
    spark, monkeypatch, share, broadcast_rows
):
    monkeypatch.setattr("ordermart.llm.frames._BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.choices(["a", "B,", "c-", "É"], k=rng.randrange(50))))
        for i in range(60)
    ] + EDGE_CASE_ROWS
    items = [
        (i, " ".join(rng.choices(["A", "b", "c", "É", "é"], k=rng.randint(4, 14))))
        for i in range(25)
    ]
    items += [
        (30, "ONE"),
        (31, None),
        (32, "?!"),
        (None, "the"),
        (33, items[0][1]),
        (33, "the least"),
        items[1],
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = detect_contamination(
            documents(spark, rows), benchmark(spark, items), 6, 2, float(share)
        ).collect()
    expected = [
        (i, *find_contamination_brute_force(text, items, 6, 2, Fraction(share)))
        for i, text in collect_texts_by_id(rows).items()
    ]
    assert sorted(map(tuple, actual)) == expected


def test_detects_contamination_at_end_of_long_text(spark, tmp_path):
    rng = random.Random(1)
    item = generate_random_words(rng, 30)
    rows = [
        (1, " ".join(generate_random_words(rng, 100_000) + item[5:17])),
        (2, " ".join(item[:9])),
        (3, None),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, [(9, " ".join(item)), (10, "; ".join(item[:15]))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    both_items_hash, empty_hash = (
        hashlib.sha256(ids).hexdigest() for ids in (b"10,9", b"")
    )
    assert sorted(
        map(tuple, benchmark_contamination(spark, str(tmp_path)).collect())
    ) == [
        (1, 100_012, 12, 2, both_items_hash, True),
        (2, 9, 0, 0, empty_hash, False),
        (3, 0, 0, 0, empty_hash, False),
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, []))
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(EDGE_CASE_ROWS))
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, "an item")])
        ).collect()
        == []
    )
