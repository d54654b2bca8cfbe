"""Tests comparing collinear chaining with a quadratic search, and passage deduplication with an exact n-gram lookup."""

import random

import pytest

from ordermart.llm.chaining import Match, align, score_chains, find_collinear_chains
from ordermart.llm.passages import (
    PassageConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    collect_texts_by_id,
)
from tests.watching import watched_writes


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def find_exact_repeats(texts, length):
    seen = set()
    repeated = {doc_id: set() for doc_id in texts}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        for start in range(len(words) - length + 1):
            ngram = tuple(words[start : start + length])
            if ngram in seen:
                repeated[doc_id].update(range(start, start + length))
            seen.add(ngram)
    return repeated


@pytest.mark.parametrize("seed", range(10))
def test_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(rng.randrange(300), rng.randrange(300), rng.randint(1, 15))
        for _ in range(60)
    )
    expected = []
    for match in matches:
        gaps = [
            (
                match.start - m.start - m.length,
                match.source_start - m.source_start - m.length,
            )
            for m in matches
        ]
        candidate_scores = [
            score - 0.1 * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= 0
        ]
        expected.append(match.length + max([0, *candidate_scores]))
    assert score_chains(matches)[0] == pytest.approx(expected)
    assert sorted(
        index for chain in find_collinear_chains(matches, 50) for index in chain
    ) == list(range(60))


def test_alignment_splits_at_unrelated_words():
    source = list(range(100))
    text = [*source[:30], *range(200, 240), *source[70:]]
    assert align([Match(0, 0, 30), Match(70, 70, 30)], text, source, 0.2) == [
        (0, 30, 0, 30, 0),
        (70, 100, 70, 100, 0),
    ]


def test_removes_only_duplicate_passages(spark):
    rng = random.Random(1)
    passage = generate_random_words(rng, 120)
    long_text = generate_random_words(rng, 60_000)
    fragmented = generate_random_words(rng, 55)
    edited = [
        *passage[:30],
        "replaced",
        *passage[31:60],
        "two",
        "inserted",
        *passage[60:90],
        *passage[92:],
    ]
    words_by_id = {
        1: passage,
        2: ["Before", *passage, "after."],
        3: ["opening", *edited, "closing"],
        4: [*passage[:49], "too", "short"],
        5: long_text,
        6: ["tail", *long_text[-50:]],
        # Every seed of this passage first occurs in a fragment below the minimum passage length.
        7: fragmented[:45],
        8: fragmented[10:],
        9: fragmented,
        10: ["again", *fragmented],
        11: [word for word in generate_random_words(rng, 20) for _ in range(12)],
    } | {doc_id: passage for doc_id in range(100, 400)}
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in words_by_id.items()),
        *EDGE_CASE_ROWS,
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    deduplicated_texts = {
        2: "Before after.",
        3: "opening closing",
        6: "tail ",
        10: "again ",
    } | dict.fromkeys(range(100, 400), "")
    assert {doc_id: row.text for doc_id, row in result.items()} == collect_texts_by_id(
        rows
    ) | deduplicated_texts
    assert [tuple(match) for match in result[3].passages] == [(1, 121, 0, 120, 5, 1)]
    assert (result[10].source_ids, result[10].n_removed, result[1].n_removed) == (
        [9],
        55,
        0,
    )


def test_matches_cover_all_exact_repeats_and_respect_edit_threshold(spark):
    rng = random.Random(2)
    base_texts = [
        rng.choices("abc", k=150),
        generate_random_words(rng, 150),
        ["x", "y"] * 75,
        sorted("pqrstuvwz" * 17),
    ]
    rows = []
    for doc_id in range(150):
        spans = [
            (rng.choice(base_texts), rng.randrange(130), rng.randint(5, 30))
            for _ in range(4)
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    word
                    for words, start, size in spans
                    for word in words[start : start + size]
                ),
            )
        )
    config = PassageConfig(min_words=20, seed_words=4, seed_spacing=5)
    covered = {doc_id: set() for doc_id, _ in rows}
    words_by_id = {doc_id: text.split() for doc_id, text in rows}
    for match in find_repeated_passages(documents(spark, rows), config).collect():
        duplicate = words_by_id[match.doc_id][match.start : match.stop]
        source = words_by_id[match.source_id][match.source_start : match.source_stop]
        assert (
            len(duplicate) >= 20
            and edit_distance(duplicate, source) <= match.edits <= len(duplicate) / 5
        )
        assert (match.source_id, match.source_start) < (match.doc_id, match.start)
        covered[match.doc_id].update(range(match.start, match.stop))
    assert all(
        positions <= covered[doc_id]
        for doc_id, positions in find_exact_repeats(dict(rows), 20).items()
    )


def test_detects_passages_with_80_to_90_percent_identity(spark):
    rng = random.Random(3)
    patterns = [
        (size, range(step - 1, size - 1, step))
        for size in (60, 100, 500)
        for step in (5, 6, 8, 10)
    ]
    patterns += [
        (60, rng.sample(range(1, 59), edits)) for edits in (6, 9, 12) for _ in range(40)
    ]
    rows = []
    for size, edit_positions in [*patterns, (100, range(3, 100, 4))]:
        passage = generate_random_words(rng, size)
        for words in (
            passage,
            [
                f"new{i}" if i in edit_positions else word
                for i, word in enumerate(passage)
            ],
        ):
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *generate_random_words(rng, 20),
                            *words,
                            *generate_random_words(rng, 20),
                        ]
                    ),
                )
            )
    actual = {
        (row.doc_id, row.source_id)
        for row in find_repeated_passages(documents(spark, rows)).collect()
    }
    assert len(actual) == len(patterns)
    assert actual == {(2 * i + 1, 2 * i) for i in range(len(patterns))}


def test_detects_near_duplicates_despite_earlier_fragments_and_false_candidates(spark):
    rng = random.Random(4)
    passage = generate_random_words(rng, 55)
    long_text = generate_random_words(rng, 200)
    # These match both ends of the passage at the same offsets, but differ too much in between.
    false_candidates = [
        [*passage[:12], *generate_random_words(rng, 31), *passage[43:]]
        for _ in range(40)
    ]
    earlier_docs = [
        passage[:45],
        passage[10:],
        *false_candidates,
        *(long_text[i : i + 30] for i in range(0, 200, 20)),
    ]
    words_by_id = dict(enumerate(earlier_docs)) | {
        100: passage,
        101: long_text,
        102: ["again", *passage[:27], "replaced", *passage[28:]],
        103: [word for i, word in enumerate(long_text) if i % 10 != 5],
    }
    rows = [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert {row.doc_id: (row.text, row.source_ids) for row in result} == {
        102: ("again ", [100]),
        103: ("", [101]),
    }


def test_long_run_of_one_word_produces_few_passages(spark):
    (row,) = remove_repeated_passages(
        documents(spark, [(1, "start " + "again " * 50_000 + "end")])
    ).collect()
    assert (row.text, row.n_removed) == ("start again end", 49_999)
    assert len(row.passages) < 5


def test_does_not_write_a_row_per_unique_word(spark):
    rng = random.Random(5)
    texts = [" ".join(generate_random_words(rng, 1000)) for _ in range(40)]
    with watched_writes(spark) as writes:
        actual = find_repeated_passages(
            documents(spark, [*enumerate(texts), (-1, texts[7])])
        ).collect()
    assert [(row.doc_id, row.source_id, row.start, row.stop) for row in actual] == [
        (7, -1, 0, 1000)
    ]
    assert sum(write.rows for write in writes) < 4000


def test_shared_boilerplate_does_not_trigger_all_pairs_alignment(spark):
    rng = random.Random(6)
    header = generate_random_words(rng, 15)
    footer = generate_random_words(rng, 15)
    bodies = [
        [
            word
            for rare_word in generate_random_words(rng, 10)
            for word in (rare_word, rare_word + "s", "the")
        ]
        for _ in range(150)
    ]
    # The edits break every seed in this body, and its source follows 120 documents with the same header and footer.
    edited = [f"new{i}" if i % 4 == 0 else word for i, word in enumerate(bodies[120])]
    rows = [
        (doc_id, " ".join([*header, *body, *footer]))
        for doc_id, body in enumerate([*bodies, edited])
    ]
    with watched_writes(spark) as writes:
        actual = find_repeated_passages(documents(spark, rows)).collect()
    assert [
        (row.doc_id, row.source_id, row.start, row.stop, row.edits) for row in actual
    ] == [(150, 120, 0, 60, 8)]
    assert sum(write.rows for write in writes if "matches" in write.types) < 10 * len(
        rows
    )


def test_does_not_write_a_row_per_seed_for_duplicate_documents(spark):
    text = " ".join(generate_random_words(random.Random(7), 1000))
    with watched_writes(spark) as writes:
        actual = find_repeated_passages(
            documents(spark, [(doc_id, text) for doc_id in range(40)])
        ).collect()
    assert sorted((row.doc_id, row.source_id, row.stop) for row in actual) == [
        (n, 0, 1000) for n in range(1, 40)
    ]
    assert sum(write.rows for write in writes) < 4000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
