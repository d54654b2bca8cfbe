"""Queries that run the text operators with production settings on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad

from ordermart.llm import (
    decontamination,
    line_dedup,
    packing,
    passages,
    quality,
    simhash,
    token_files,
    toxicity,
    warc,
)
from ordermart.llm.tokens import Vocabulary
from ordermart.llm.training import held_out
from ordermart.llm.vector_search import quantize, find_top_k_inner_products
from ordermart.scratch import create_session_folder


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, sf_dir, "labels").filter(~held_out())


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences and a checksum of its token ids."""
    chunks = packing.chunk_documents(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=1)
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def apply_line_dedup(docs: DataFrame) -> DataFrame:
    """Deduplicate lines and return the remaining documents, with their new text length in ``n_chars``."""
    return line_dedup.delete_repeated_lines(docs, min_lines=1).withColumn(
        "n_chars", length("text").cast("long")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words from each document and report their sources."""
    return passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read back each document's location and checksum."""
    output_dir = create_session_folder(spark)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), output_dir, vocabulary
    )
    return (
        token_files.read_documents(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    contamination = decontamination.detect_contamination(
        *(read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"))
    return find_top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``build_packing_manifest`` on all documents."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    components = simhash.cluster_fingerprints(
        simhash.compute_fingerprints(read_table(spark, sf_dir, "documents"))
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a network trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, read_training_labels(spark, sf_dir))
    return _scores_to_predictions(toxicity.toxicity_scores(docs, model), threshold=0.5)


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.train_quality(docs, read_training_labels(spark, sf_dir))
    return _scores_to_predictions(quality.quality_scores(docs, model), threshold=0.3)


def line_run_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate lines from the documents, both single lines and consecutive runs."""
    return apply_line_dedup(read_table(spark, sf_dir, "documents"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, then read back each page's record."""
    output_dir = create_session_folder(spark)
    warc.write_pages(read_table(spark, sf_dir, "pages"), output_dir)
    pages = warc.extract_pages(
        warc.read_records(spark, output_dir, split_bytes=4 << 20)
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
