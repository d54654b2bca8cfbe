"""End-to-end tests for the five pipeline stages, using a synthetic corpus with a test case for each."""

import random

import pytest

import corpus_pipeline
from ordermart.llm.frames import stored
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_random_words

FOOTER = "\nfirst line of a footer\nsecond line of a footer"


def write_corpus(spark, data_dir, rows, toxicity_labels, benchmark_text):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(toxicity_labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rng = random.Random(0)
    word_pool = generate_random_words(rng, 60)
    texts = {
        doc_id: " ".join(rng.choices(word_pool, k=900 if doc_id == 104 else 60))
        for doc_id in range(107)
    }
    benchmark_text = " ".join(generate_random_words(rng, 20))
    # "grobnak" is a made-up insult used as the toxic term.
    suffixes = dict.fromkeys([*range(25), 100], " grobnak") | {
        101: FOOTER,
        102: FOOTER,
        106: f" {benchmark_text}",
    }
    texts |= {doc_id: texts[doc_id] + suffix for doc_id, suffix in suffixes.items()}
    texts |= {103: texts[101], 105: texts[104].replace(" ", "\t")}
    return write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *EDGE_CASE_ROWS],
        [(i, int(i < 25)) for i in range(100)],
        benchmark_text,
    )


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    docs, removed_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs, corpus_dir))
        assert filtered_df.columns[: len(docs.columns)] == docs.columns
        removed_by_stage[name] = {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        }
        docs = filtered_df
    assert removed_by_stage == {
        "toxicity": {*range(25), 100},
        "line_dedup": {103, None},
        "simhash_near_dedup": {105, 9002, 9003},
        "benchmark_decontamination": {106},
    }
    assert [row.doc_id for row in docs.collect() if FOOTER in (row.text or "")] == [101]
    packed_df = corpus_pipeline.pack(spark, docs, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    manifest = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], "an item")
    )
    assert manifest.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert manifest.collect() == []
