"""Convert raw documents into packed training sequences in five stages.

Each stage takes the session, the previous stage's output, and the corpus directory, which also holds the labels and
the benchmark. Each result is checkpointed to shared storage, so losing an executor does not recompute earlier stages.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.frames import stored
from ordermart.llm.queries import (
    build_packing_manifest,
    read_table,
    read_training_labels,
    apply_line_dedup,
)
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.toxicity import drop_toxic, train_toxicity
from ordermart.scratch import scratch_scope, create_session_folder
from ordermart.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence, and drop documents with no lines left."""
    return apply_line_dedup(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of the remaining documents a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest.

    Null and empty texts pass the filters and count as duplicates of each other, so one of them is packed, as a
    single EOS token. Line deduplication drops rows with a null ``doc_id`` and merges rows that share one. Other
    columns are passed through until packing, and an empty table produces an empty manifest.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_session_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = stored(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus_dir", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the packing manifest")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus_dir).write.parquet(args.out)
