"""Tests comparing per-word with full-text tokenization, plus round trips for grammar compression and token files."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm.grammar import compress
from ordermart.llm.token_files import read_documents, read_range, write_token_files
from ordermart.llm.tokens import Vocabulary
from ordermart.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    collect_texts_by_id,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    rng = random.Random(0)
    vocabulary = Vocabulary.load(name, end_id=7)
    parts = [
        *"    \n\t\r\x1c\x85\xa0\u2003\u3000\u0301.,'1ΣİÉ東",
        "'s",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    (encoded,) = vocabulary.encode(
        iter([pa.record_batch({"doc_id": range(len(texts)), "text": texts})])
    )
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids.tolist() for ids in np.split(encoded.ids, encoded.bounds[1:-1])] == [
        [*e.ids, 7] for e in expected
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=5), st.integers(1, 60)),
        max_size=12,
    ),
    st.data(),
)
def test_grammar_decodes_any_token_range(repeats, data):
    ids = [token for pattern, count in repeats for token in pattern * count]
    grammar = compress(np.array(ids, np.uint32))
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.decode().tolist() == ids
    assert grammar.decode_range(start, stop).tolist() == ids[start:stop]


def test_compression_builds_nested_rules():
    grammar = compress(
        np.tile(np.random.default_rng(0).permutation(200).astype(np.uint32), 500)
    )
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 1000
    assert grammar.lengths.max() >= 200


def test_compresses_large_shard_requiring_wide_symbols():
    ids = np.concatenate([np.arange(2_200_000), np.tile([5, 3], 50_000)]).astype(
        np.uint32
    )
    grammar = compress(ids)
    assert len(grammar.rules) and np.array_equal(grammar.decode(), ids)


def test_token_files_round_trip_documents_and_ranges(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    word_pool = generate_random_words(rng, 50)
    rows = [
        (doc_id, " ".join(rng.choices(word_pool, k=rng.randrange(200))))
        for doc_id in rng.sample(range(500), 200)
    ]
    rows += [(700, " ".join(rng.choices(word_pool, k=100_000))), *EDGE_CASE_ROWS]
    output_dir = str(tmp_path / "token files")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), output_dir, vocabulary)

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    corpus = []
    expected = []
    for doc_id, text in collect_texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(corpus), len(ids), np.array(ids, "<u4").tobytes()))
        corpus += ids
    assert sorted(map(tuple, read_documents(spark, output_dir).collect())) == expected
    parts = sorted(read_range(spark, output_dir, 1234, 56_789).collect())
    assert len(parts) > 1
    assert (
        np.frombuffer(b"".join(part.ids for part in parts), "<u4").tolist()
        == corpus[1234:56_789]
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.rpg")) < len(corpus)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocabulary)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Vocabulary.load("byte_bpe_50k.json", end_id=2),
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
