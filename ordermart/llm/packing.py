"""Pack documents into training sequences with best-fit bin packing, planned from a histogram of chunk lengths.

The planner only needs the number of chunks of each length, so the plan's size and cost depend on the capacity
alone. Each chunk is then assigned a slot by its rank among the chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from ordermart.llm.arrays import concat_ranges, unflatten
from ordermart.llm.frames import get_document_texts, stored
from ordermart.llm.tasks import Batches, map_batches
from ordermart.llm.tokens import Vocabulary
from ordermart.operators.scans import sum_before, with_scans


class SlotRange(NamedTuple):
    """Slots for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text encodes to just the end token. Rows with a null ``doc_id`` are dropped, the rest are
    deduplicated (see ``deduplicate_by_id``), and other columns are ignored.
    """
    chunk_fn = partial(_chunk_batches, vocabulary=vocabulary, capacity=capacity)
    return map_batches(
        get_document_texts(docs),
        chunk_fn,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, using best-fit decreasing.

    Chunks of equal length are assigned in ``doc_id`` and ``piece`` order, so the result does not depend on
    partitioning. Other columns are preserved and shuffled only once. Empty input produces empty output.
    """
    nested_df = stored(
        chunks.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    # Safe to collect: at most one row per length.
    histogram = dict(nested_df.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), SlotRange._fields)
    )
    ranked = with_scans(
        nested_df.drop("row"), ["length"], ["doc_id", "piece"], rank=sum_before(lit(1))
    )
    assignments = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments = assignments.join(nested_df, ["length", "doc_id", "piece"])
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assignments.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, treating identically filled sequences as one group.

    Each length adds at most three groups, and filling a group at least halves its free space, so the plan has at
    most ``3 * capacity * (1 + log2(capacity))`` rows regardless of corpus size.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    plan, open_groups, next_id = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(open_groups, (length,))
            if best_fit < len(open_groups):
                free_space, first_id, n_sequences = open_groups.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                n_sequences = -((rank - count) // (capacity // length))
                next_id += n_sequences
            per_sequence = free_space // length
            n_assigned = min(count - rank, per_sequence * n_sequences)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_assigned,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_assigned
            n_full, remainder = divmod(n_assigned, per_sequence)
            for n_added, size in (
                (per_sequence, n_full),
                (remainder, int(remainder > 0)),
                (0, n_sequences - n_full - (remainder > 0)),
            ):
                if size and free_space > n_added * length:
                    insort(open_groups, (free_space - n_added * length, first_id, size))
                first_id += size
    return plan


def _chunk_batches(batches: Batches, vocabulary: Vocabulary, capacity: int) -> Batches:
    for doc_ids, ids, offsets in vocabulary.encode(batches):
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], chunk_counts) + chunk_indices * capacity,
            offsets[-1],
        )
        yield pa.record_batch(
            {
                "doc_id": np.repeat(doc_ids, chunk_counts),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": unflatten(ids, chunk_offsets),
            }
        )
