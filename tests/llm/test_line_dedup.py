"""Tests comparing the suffix array with an in-memory sort, and line deduplication with a brute-force reference."""

import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from corpus_pipeline import remove_repeated_lines
from ordermart.llm.line_dedup import delete_repeated_lines, find_repeated_line_runs
from ordermart.llm.queries import line_run_dedup
from ordermart.llm.suffix_array import (
    compute_lcp,
    find_candidate_suffixes,
    sort_suffixes,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_texts_by_id


def deduplicate_lines_brute_force(texts, min_lines):
    seen, result = set(), {}
    for doc_id, text in texts.items():
        lines, repeated = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.encode().strip()
        ]
        for start in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(
                lines[index] for index in nonblank_indices[start : start + min_lines]
            )
            if run in seen:
                repeated.update(range(start, start + min_lines))
            seen.add(run)
        removed_indices = {
            n
            for i in repeated
            for n in range(
                nonblank_indices[i], nonblank_indices[i + (i + 1 in repeated)] + 1
            )
        }
        if not repeated or len(repeated) < len(nonblank_indices):
            result[doc_id] = "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
    return result


def test_suffix_ranks_and_lcp_match_in_memory_sort(spark):
    rng = random.Random(0)
    alphabet = [0, 5, 1 << 62, (1 << 63) - 1]
    base = rng.choices(alphabet, k=30)
    texts = [
        base,
        base,
        [5] * 20,
        [0, 5] * 9,
        *(rng.choices(alphabet[:2], k=25) for _ in range(5)),
    ]
    texts += [
        [rng.choice([*alphabet, 100 + i]) if rng.random() < 0.08 else s for s in base]
        for i in range(12)
    ]
    rows = [
        (doc_id, position, symbol)
        for doc_id, text in enumerate(texts)
        for position, symbol in enumerate(text)
    ]
    counts = Counter(symbol for *_, symbol in rows)
    expected_suffixes = {
        (d, p): tuple(takewhile(lambda s: counts[s] > 1, texts[d][p:]))
        for d, p, s in rows
        if counts[s] > 1
    }
    sorted_suffixes = sorted(expected_suffixes.values())

    suffixes_df = find_candidate_suffixes(
        spark.createDataFrame(rows, "doc_id long, position int, symbol long"), 1
    )
    ranked_df = sort_suffixes(suffixes_df)
    ranks = {
        key: sorted_suffixes.index(suffix) for key, suffix in expected_suffixes.items()
    }
    assert {
        (row.doc_id, row.position): row.rank for row in ranked_df.collect()
    } == ranks
    expected_lcp = {
        rank: len(commonprefix(sorted_suffixes[rank - 1 : rank + 1])) if rank else 0
        for rank in ranks.values()
    }
    assert {
        row.rank: row.lcp for row in compute_lcp(ranked_df, suffixes_df).collect()
    } == expected_lcp


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_dedup_keeps_first_occurrence(spark, min_lines):
    rng = random.Random(min_lines)
    line_pool = ["", " ", *"abcdef"]
    rows = [
        (i, "\n".join(rng.choices([*line_pool, f"own {i}"], k=rng.randrange(14))))
        for i in range(120)
    ]
    rows += [
        (i, f"title {i}\nshared\n\nby\nmany\n") for i in range(200, 300)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    result = delete_repeated_lines(docs, min_lines)
    assert result.columns == docs.columns
    actual = sorted((row.doc_id, row.text) for row in result.collect())
    assert actual == list(
        (
            deduplicate_lines_brute_force(collect_texts_by_id(rows), min_lines)
            | {9001: None}
        ).items()
    )


def test_query_and_pipeline_stage_remove_single_duplicate_line(spark, tmp_path):
    docs = documents(
        spark,
        [(1, "a\nshared\nb"), (2, "c\nshared\nd"), (3, "one line"), (4, "one line")],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for result in (
        line_run_dedup(spark, str(tmp_path)),
        remove_repeated_lines(spark, docs, str(tmp_path)),
    ):
        assert {row.doc_id: row.text for row in result.collect()} == {
            1: "a\nshared\nb",
            2: "c\nd",
            3: "one line",
        }


def test_long_duplicate_run_is_reported_once_with_source(spark):
    lines = [f"line {number}" for number in range(30_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines[5:], "end"]))]
    assert [
        tuple(row) for row in find_repeated_line_runs(documents(spark, rows)).collect()
    ] == [(2, 1, 29_996, 1)]


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_lines(documents(spark, [])).collect() == []
