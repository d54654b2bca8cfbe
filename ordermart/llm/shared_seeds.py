"""Join every occurrence of a seed to its first occurrence, using one shuffle of packed blocks.

There is one seed per word and most occur only once, so one row per seed would cost far more than the text itself.
Each row is instead a block: the seeds from a batch of documents that fall into one hash bucket. Each bucket has an
even block ID for first occurrences within the batch, and the next odd ID for their duplicates. Only a bucket's even
blocks are held in memory together, so a frequent seed uses no more memory than one that occurs once per block.

Shared seeds are shuffled back to their documents in blocks as well. Each document stores them in one row,
run-length encoded as ``runs`` of consecutive seeds whose first occurrences are also consecutive, so a copy of any
length is a single run.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from ordermart.llm.arrays import (
    sizes_to_offsets,
    extend_hashes,
    flatten,
    parent_indices,
    concat_ranges,
    find_run_starts,
    unflatten,
)
from ordermart.llm.frames import stored
from ordermart.llm.tasks import Batches, map_batches
from ordermart.operators.joins import union_all

_SEED_BATCH_SIZE = 1 << 19
_SEED_READ_BATCH_SIZE = 1 << 16
_SEED_FIELDS = {
    "doc_id": "<i8",
    "start": "<i4",
    "seed": "<i8",
    "period": "i1",
    "repeated": "?",
}
_SHARED_FIELDS = {
    "doc_id": "<i8",
    "start": "<i4",
    "period": "i1",
    "source_id": "<i8",
    "source_start": "<i4",
}
_RUN_DTYPE = np.dtype([("size", "<i4"), *list(_SHARED_FIELDS.items())[1:]])


class Seeds(NamedTuple):
    """Seed occurrences, one array per field. ``repeated`` flags some of those known to occur again."""

    doc_id: np.ndarray
    start: np.ndarray
    seed: np.ndarray
    period: np.ndarray
    repeated: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the occurrences at ``indices``."""
        return self._make(values[indices] for values in self)


class SharedSeeds(NamedTuple):
    """The ordered shared seeds of a document batch, one array per field. ``row`` is the document's index in the batch."""

    row: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    period: np.ndarray
    source_id: np.ndarray
    source_start: np.ndarray

    def is_later(self) -> np.ndarray:
        """Return a mask that is True for every occurrence of a seed except its first."""
        return (self.doc_id != self.source_id) | (self.start != self.source_start)

    def names(self) -> np.ndarray:
        """Return seed IDs, computed by hashing the location of each seed's first occurrence."""
        return extend_hashes(
            _hash_doc_ids(self.source_id), self.source_start.view(np.uint64)
        ).view(np.int64)


SeedFinder = Callable[[Batches], Iterator[Seeds]]


def find_shared_seeds(
    texts: DataFrame, seed_finders: Sequence[SeedFinder], buckets: int
) -> DataFrame:
    """Each ``doc_id`` with the ``runs`` of its seeds that occur more than once, for ``seeds_of`` to read.

    Each of ``shares`` gives its seeds of some whole texts at a time, those of each text in order. Equal seeds
    belong to the same share, and one share is shuffled after the other.
    """
    groups, shards = buckets * len(seed_finders), []
    for find_seeds in seed_finders:
        blocks = map_batches(
            texts,
            partial(_build_seed_blocks, find_seeds=find_seeds, buckets=buckets),
            _schema(_SEED_FIELDS),
        )
        by_bucket = blocks.repartitionById(
            buckets, shiftright("block", 1)
        ).sortWithinPartitions("block")
        shards.append(
            stored(
                map_batches(
                    by_bucket,
                    partial(_add_first_occurrences, groups=groups),
                    _schema(_SHARED_FIELDS),
                )
            )
        )
    by_group = (
        union_all(shards)
        .repartitionById(buckets, col("block"))
        .sortWithinPartitions("block")
    )
    return map_batches(by_group, _encode_seed_runs, "doc_id long, runs binary")


def decode_seed_runs(batches: Batches) -> Iterator[tuple[pa.RecordBatch, SharedSeeds]]:
    """Yield small batches of ``find_shared_seeds`` rows together with the seeds decoded from their runs."""
    for batch in batches:
        data, offsets = flatten(batch["runs"])
        runs = data.view(_RUN_DTYPE)
        offsets = offsets // _RUN_DTYPE.itemsize
        chunk_starts = find_run_starts(
            sizes_to_offsets(runs["size"])[offsets[:-1]] // _SEED_READ_BATCH_SIZE
        )
        for start, stop in pairwise([*chunk_starts.tolist(), len(batch)]):
            docs, chunk_runs = batch[start:stop], runs[offsets[start] : offsets[stop]]
            sizes = chunk_runs["size"]
            row_indices = np.repeat(parent_indices(offsets[start : stop + 1]), sizes)
            starts, source_starts = (
                concat_ranges(chunk_runs[name], sizes)
                for name in ("start", "source_start")
            )
            periods, source_ids = (
                np.repeat(chunk_runs[name], sizes) for name in ("period", "source_id")
            )
            yield docs, SharedSeeds(
                row_indices,
                docs["doc_id"].to_numpy()[row_indices],
                starts,
                periods,
                source_ids,
                source_starts,
            )


def get_duplicate_runs(seeds: DataFrame) -> DataFrame:
    """Return the duplicate runs from ``find_shared_seeds``: ``doc_id``, ``size``, ``start`` and the source location."""
    runs = map_batches(
        seeds,
        _explode_runs,
        "doc_id long, size long, start long, source_id long, source_start long",
    )
    return runs.filter("doc_id != source_id OR start != source_start")


def _explode_runs(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = flatten(batch["runs"])
        fields = {
            name: data.view(_RUN_DTYPE)[name].astype(np.int64)
            for name in _RUN_DTYPE.names
            if name != "period"
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    parent_indices(offsets // _RUN_DTYPE.itemsize)
                ),
                **fields,
            }
        )


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(["block int", *(f"{name} binary" for name in fields)])


def _build_seed_blocks(
    batches: Batches, find_seeds: SeedFinder, buckets: int
) -> Batches:
    pending, size = [], 0
    for seeds in find_seeds(batches):
        pending.append(seeds)
        size += len(seeds.seed)
        if size >= _SEED_BATCH_SIZE:
            yield _bucket_seeds(_concat_and_sort_seeds(pending), buckets)
            pending, size = [], 0
    if size:
        yield _bucket_seeds(_concat_and_sort_seeds(pending), buckets)


def _bucket_seeds(seeds: Seeds, buckets: int) -> pa.RecordBatch:
    first_indices, inverse = _find_first_occurrences(seeds.seed)
    is_duplicate = first_indices[inverse] != np.arange(len(inverse))
    seeds.repeated[first_indices[inverse[is_duplicate]]] = True
    return _pack_blocks(
        2 * ((seeds.seed >> 32) % buckets) + is_duplicate, seeds, _SEED_FIELDS
    )


def _pack_blocks(
    blocks: np.ndarray, columns: Sequence[np.ndarray], fields: dict[str, str]
) -> pa.RecordBatch:
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(blocks[order])
    offsets = np.append(starts, len(order))
    packed = [
        unflatten(values[order].astype(dtype), offsets)
        for values, dtype in zip(columns, fields.values())
    ]
    return pa.record_batch(
        [blocks[order[starts]].astype(np.int32), *packed], ["block", *fields]
    )


def _unpack_blocks(
    batches: Batches, fields: dict[str, str]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, stop in pairwise([*find_run_starts(blocks).tolist(), len(blocks)]):
            yield blocks[start], [
                flatten(batch[name][start:stop])[0].view(dtype)
                for name, dtype in fields.items()
            ]


def _add_first_occurrences(batches: Batches, groups: int) -> Batches:
    sources = None
    for block, chunks in groupby(_unpack_blocks(batches, _SEED_FIELDS), itemgetter(0)):
        chunks = (Seeds(*columns) for _, columns in chunks)
        if block % 2:
            for seeds in chunks:
                yield _bucket_by_doc_id(
                    seeds, sources, np.searchsorted(sources.seed, seeds.seed), groups
                )
        else:
            seeds = _concat_and_sort_seeds(chunks)
            first_indices, inverse = _find_first_occurrences(seeds.seed)
            sources = seeds.take(first_indices)
            shared_indices = np.flatnonzero(
                seeds.repeated | (np.bincount(inverse) > 1)[inverse]
            )
            yield _bucket_by_doc_id(
                seeds.take(shared_indices), sources, inverse[shared_indices], groups
            )


def _bucket_by_doc_id(
    seeds: Seeds, sources: Seeds, source_indices: np.ndarray, groups: int
) -> pa.RecordBatch:
    columns = [
        seeds.doc_id,
        seeds.start,
        seeds.period,
        sources.doc_id[source_indices],
        sources.start[source_indices],
    ]
    return _pack_blocks(_hash_doc_ids(seeds.doc_id) % groups, columns, _SHARED_FIELDS)


def _encode_seed_runs(batches: Batches) -> Batches:
    for _, chunks in groupby(_unpack_blocks(batches, _SHARED_FIELDS), itemgetter(0)):
        doc_ids, *columns = map(np.concatenate, zip(*(chunk for _, chunk in chunks)))
        encoded_ids = pa.array(doc_ids).dictionary_encode()
        positions = (encoded_ids.indices.to_numpy().astype(np.int64) << 32) + columns[0]
        order = np.argsort(positions)
        positions, *columns = (values[order] for values in (positions, *columns))
        _, period_diffs, source_id_diffs, source_start_diffs = map(np.diff, columns)
        continues_run = (
            (np.diff(positions) == 1)
            & (period_diffs == 0)
            & (source_id_diffs == 0)
            & (source_start_diffs == 1)
        )
        run_starts = np.flatnonzero(np.concatenate([[True], ~continues_run]))
        runs = np.rec.fromarrays(
            [
                np.diff(run_starts, append=len(positions)),
                *(values[run_starts] for values in columns),
            ],
            _RUN_DTYPE,
        )
        offsets = (
            np.append(find_run_starts(positions[run_starts] >> 32), len(runs))
            * _RUN_DTYPE.itemsize
        )
        yield pa.record_batch(
            [encoded_ids.dictionary, unflatten(np.frombuffer(runs, np.uint8), offsets)],
            ["doc_id", "runs"],
        )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return extend_hashes(doc_ids.view(np.uint64), np.uint64(1))


def _concat_and_sort_seeds(chunks: Iterable[Seeds]) -> Seeds:
    seeds = Seeds(*map(np.concatenate, zip(*chunks)))
    return seeds.take(np.argsort(seeds.doc_id, kind="stable"))


def _find_first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, sorted by value, and the inverse indices, as in ``np.unique``."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(values))
    )
    return np.minimum.reduceat(order, starts), inverse
