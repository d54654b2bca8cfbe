"""Compaction and customer erasure for partitioned datasets. Each job rewrites only the affected partitions."""

import math
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, sha2

from ordermart import files
from ordermart.operators.bloom import build_bloom_filter
from ordermart.operators.joins import splittable_join, union_all
from ordermart.scratch import materialize
from ordermart.session import default_settings
from ordermart.sources.lake import TARGET_FILE_BYTES, PartitionedDataset, save

# Limits the size of each rewrite's query plan (one scan per partition) and journal.
_PARTITIONS_PER_REWRITE = 128
# Spark would otherwise run a union of single-task scans as a single task.
_COMPACTION_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def compact(
    dataset: PartitionedDataset,
    target_bytes: int = TARGET_FILE_BYTES,
    surplus: float = 0.25,
) -> DataFrame:
    """Compact partitions that have more files than their size requires, without changing any rows.

    ``surplus`` is the tolerated fraction of excess files, so one late file does not trigger a rewrite of a
    large partition. Returns ``files_before`` and ``files_after`` for every partition.
    """
    dataset.finish_writes()
    stats_before = materialize(dataset.file_sizes())
    target_file_counts = {
        partition: target_count
        for partition, file_count, size_bytes in stats_before.collect()
        if file_count
        > (target_count := math.ceil(size_bytes / target_bytes)) * (1 + surplus)
    }
    with default_settings(dataset.spark, _COMPACTION_CONF):
        for batch in map(
            dict, batched(target_file_counts.items(), _PARTITIONS_PER_REWRITE)
        ):
            dataset.rewrite(
                dataset.read(batch), partial(_partition_for_compaction, dataset, batch)
            )
    stats_after = dataset.file_sizes().selectExpr(
        f"{dataset.column} AS _partition", "files AS files_after"
    )
    comparison = stats_before.join(
        stats_after, col(dataset.column).eqNullSafe(col("_partition"))
    )
    return comparison.selectExpr(dataset.column, "files AS files_before", "files_after")


def forget_customers(fact: PartitionedDataset, customers: DataFrame) -> DataFrame:
    """Null out these customers' IDs in the fact table, so their sales are treated as guest sales.

    All lines and amounts are preserved. The raw tables are not modified, so hashes of the IDs are saved in an
    erasure log that every later load, backfill and rebuild applies (see ``mask_erased_customers``).
    Returns the number of affected ``customers`` and ``lines`` per rewritten partition.
    """
    fact.finish_writes()
    ids_to_erase = materialize(
        customers.select("customer_id", lit(True).alias("_is_leaving")).distinct()
    )
    save(
        ids_to_erase.select(_customer_digest()).dropna(),
        _get_erasure_log_path(fact),
        "append",
    )
    candidate_rows = fact.read().transform(
        build_bloom_filter(ids_to_erase, "customer_id")
    )
    report = materialize(
        splittable_join(candidate_rows, ids_to_erase, "customer_id")
        .groupBy(fact.column)
        .agg(
            count_distinct("customer_id").alias("customers"), count("*").alias("lines")
        )
    )
    # Rewrite even if no partition is affected, to supersede an earlier journal that may still contain the IDs.
    fact.rewrite(mask_erased_customers(fact, fact.read(fact.partitions_of(report))))
    return report


def mask_erased_customers(fact: PartitionedDataset, df: DataFrame) -> DataFrame:
    """Set ``customer_id`` to null for every customer in the fact table's erasure log."""
    if not files.exists(fact.spark, _get_erasure_log_path(fact)):
        return df
    erased_digests = (
        fact.spark.read.schema("_digest string")
        .parquet(_get_erasure_log_path(fact))
        .distinct()
    )
    flagged = splittable_join(
        df.select("*", _customer_digest()),
        erased_digests.withColumn("_is_forgotten", lit(True)),
        "_digest",
        "left",
    )
    return flagged.withColumn(
        "customer_id", expr("IF(_is_forgotten, NULL, customer_id)")
    ).select(*df.columns)


def _get_erasure_log_path(fact: PartitionedDataset) -> str:
    return f"{fact.path.rstrip('/')}_forgotten"


def _customer_digest() -> Column:
    return sha2(col("customer_id").cast("string"), 256).alias("_digest")


def _partition_for_compaction(
    dataset: PartitionedDataset, wanted_files: dict, stored_rows: DataFrame
) -> DataFrame:
    """Coalesce each partition that fits in one file to avoid a shuffle, and repartition larger ones evenly."""
    large_partitions = {
        partition: file_count
        for partition, file_count in wanted_files.items()
        if file_count > 1
    }
    partition_col = col(dataset.column)
    dfs = [
        stored_rows.filter(partition_col.eqNullSafe(value)).coalesce(1)
        for value in wanted_files
        if value not in large_partitions
    ]
    if large_partitions:
        dfs.append(
            _repartition_evenly(
                dataset, large_partitions, dataset.within(large_partitions, stored_rows)
            )
        )
    return union_all(dfs)


def _repartition_evenly(
    dataset: PartitionedDataset, wanted_files: dict, stored_rows: DataFrame
) -> DataFrame:
    """Distribute each partition's rows evenly across tasks, with one task per output file."""
    task_ranges, num_tasks = [], 0
    for partition, file_count in wanted_files.items():
        task_ranges.append(
            {"_partition": partition, "_first_task": num_tasks, "_tasks": file_count}
        )
        num_tasks += file_count
    schema = f"_partition {dataset.column_type}, _first_task int, _tasks int"
    task_ranges_df = dataset.spark.createDataFrame(
        pa.Table.from_pylist(task_ranges), schema
    )
    # Hashing the file path and row index spreads even identical rows and is deterministic across task retries.
    hashed = stored_rows.withColumn(
        "_card", F.hash("_metadata.file_path", "_metadata.row_index")
    )
    joined = hashed.join(
        task_ranges_df, col(dataset.column).eqNullSafe(col("_partition"))
    )
    return joined.repartitionById(
        num_tasks, expr("_first_task + pmod(_card, _tasks)")
    ).select(*stored_rows.columns)
