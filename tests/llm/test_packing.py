"""Tests comparing the count-based packing plan with best-fit decreasing, and packed sequences with tokenizer output."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordermart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_slots,
)
from ordermart.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    collect_texts_by_id,
)


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@pytest.mark.parametrize("seed", range(10))
def test_packing_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), rng.randint(1, 40)), k=500)
    loads = Counter()
    for slots in plan_slots(Counter(lengths), 64):
        for i in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(i, slots.per_sequence)
            assert (
                loads[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            loads[slots.first_sequence + sequence_index] += slots.length
    assert sorted(loads.values()) == compute_best_fit_loads(lengths, 64)


def test_packing_plan_is_bounded_and_rejects_oversized_chunks():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 4097)}, 4096))
        < 20_000
    )
    with pytest.raises(ValueError):
        plan_slots({65: 1}, 64)


def test_sequences_contain_each_token_exactly_once(spark):
    rng = random.Random(0)
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    rows = [
        (i, " ".join(generate_random_words(rng, rng.randrange(30)))) for i in range(200)
    ]
    rows += [(i, "the same length") for i in range(200, 350)]
    rows += [
        (400, "word " * 63),
        (401, "word " * 64),
        (402, "word " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_chunks(chunk_documents(documents(spark, rows), vocabulary, 64), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    tokenizer, expected = Tokenizer.from_str(vocabulary.definition), []
    for doc_id, text in collect_texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    assert sorted(actual) == expected
    assert sorted(map(len, sequences.values())) == compute_best_fit_loads(
        [len(ids) for *_, ids in expected], 64
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_chunks(
            chunk_documents(
                documents(spark, []), Vocabulary.load("word_bpe_49k.json", 1)
            )
        ).collect()
        == []
    )
